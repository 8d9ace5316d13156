"""Key columns, statuses and defaults shared by all stages of the service."""

from datetime import datetime, timezone

# An upload is identified by its business and the time it arrived in the object store.
UPLOAD_KEY = ["business_id", "upload_timestamp"]
ROW_KEY = [*UPLOAD_KEY, "row_no"]
OBJECT_KEY = ["s3_key", "bucket_name"]

# File processing statuses.
RECEIVED = "Received"
ROUTED = "Routed"
BATCH_PROCESSING = "BatchProcessing"
FAILED = "Failed"
PROCESSED = "Processed"
PARTIALLY_PROCESSED = "Partially Processed"
SKIPPED = "Skipped"

INDEX_DIMENSION = 64

# Jobs never read the system clock, so reruns are deterministic. They take the time as an
# argument, which defaults to this timestamp; the CLI passes the current time instead.
SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)
