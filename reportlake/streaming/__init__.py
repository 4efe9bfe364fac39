"""Streaming jobs that incrementally update tables as reports arrive.

Reports arrive up to a year late and none may be dropped, so no watermark could ever expire state.
These jobs therefore keep state in Parquet tables instead of Spark's state store. Each micro-batch
reads only the affected partitions and appends only its changes. All writes are idempotent, so
restarting a job neither loses nor duplicates input.
"""
