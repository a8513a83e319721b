"""Streaming jobs.

The feeds contain duplicates and records that arrive days late, so a watermark would either drop data or let state
grow unbounded. These jobs keep their state in day-partitioned warehouse tables instead. Each micro-batch
reads only the affected partitions and is idempotent, which together with the stream's checkpoint gives
exactly-once semantics. Only the event page stream also uses Spark's state store, to drop recent duplicates
before the exact lookup in the warehouse.

By default, a job processes all available files, ``files_per_batch`` at a time, and then stops. With ``every_seconds``
it keeps running and polls for new files at that interval.
"""
