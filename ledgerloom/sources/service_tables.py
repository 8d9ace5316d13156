"""Names, keys and layouts of the output tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.sources.json_folders import JsonFiles
from ledgerloom.sources.mailbox import WorkQueue
from ledgerloom.sources.outputs import OutputFolder, OutputTable


def per_upload_table(output: OutputFolder, name: str) -> OutputTable:
    """Return a table keyed by upload, so reloading an upload replaces all of its rows."""
    return output.table(name, UPLOAD_KEY, located_by="upload_timestamp")


def file_registry_table(output: OutputFolder, initial_rows: DataFrame) -> OutputTable:
    """Return the file registry, initializing it with ``initial_rows`` if it does not exist."""
    table = per_upload_table(output, "registry")
    return table if table.exists() else table.replace(initial_rows)


def work_messages(output: OutputFolder) -> WorkQueue:
    return WorkQueue(output.spark, f"{output.path}/work_messages")


def rejected_notifications(output: OutputFolder) -> OutputTable:
    return output.table("rejected_notifications", ["delivery_id", "record_no"])


def rejected_messages(output: OutputFolder) -> OutputTable:
    return output.table("rejected_messages", ["delivery_id"])


def noise_profile_files(output: OutputFolder) -> JsonFiles:
    return JsonFiles(output.spark, f"{output.path}/noise_profiles", "business_id")
