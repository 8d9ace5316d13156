-- Whether entry passes the filters of request.
(request.business_id IS NULL OR request.business_id = entry.business_id)
AND (request.business_region IS NULL OR request.business_region = entry.business_region)
AND (request.data_type IS NULL OR request.data_type = entry.data_type)
AND (request.from_time IS NULL OR request.from_time <= entry.indexed_at)
AND (request.to_time IS NULL OR entry.indexed_at < request.to_time)
