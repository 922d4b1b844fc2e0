"""Structured Streaming jobs that read files from landing directories.

The feed is paginated backwards in time and old weeks are backfilled much later, so watermarks are
opt-in and late data is never dropped by default. Each job needs its own ``output`` directory for
its checkpoint and tables, which are plain partitioned Parquet. Jobs write absolute values or commit
the batch id with the rows, so replaying a batch after a restart is idempotent.

By default a job processes all available files, ``files_per_batch`` at a time, and returns its
table. With ``poll_seconds`` it keeps running and polls for new files at that interval. Files must
appear atomically: write them elsewhere, or under a name that starts with ``_``, and then rename
them. A job can also stream from a message store after the store's initial load.

With ``archive``, a batch's files are moved to that directory as soon as the next batch begins, so
polls and restarts no longer list them. Use it only if no other job reads the same files.
"""
