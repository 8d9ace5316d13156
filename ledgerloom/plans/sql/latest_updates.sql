-- Each upload's newest status update, and how many distinct ones it has.
SELECT
    business_id,
    upload_timestamp,
    arg_max(new_status, (updated_at, update_id)) AS new_status,
    max(updated_at) AS updated_at,
    count(DISTINCT update_id) AS updates
FROM status_updates
GROUP BY ALL
