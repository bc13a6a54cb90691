"""Structured Streaming jobs that incrementally update tables from live event logs.

Rows may arrive months late and must still be counted, so there is no watermark that would let Spark
evict state. The jobs therefore keep no state on the executors. Each micro-batch is aggregated with
the same code as the batch jobs and merged into a stored table along with its batch ID. A batch
replayed after a failure is skipped, so every row is counted exactly once.

Each job is a function that takes streams and a folder and returns a ``DataStreamWriter``. The
caller sets a trigger and starts it. A companion function reads the current result from the folder.
"""
