"""Batch jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``NAME.parquet``. Jobs that write also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Jobs are idempotent: rerunning one
on the same ``output_dir``, even after an interrupted run, leaves the same rows in every table.
"""
