"""Structured Streaming jobs over arriving files.

Sources are folders that files land in (Parquet here, one file per arrival);
every job keeps its progress in a checkpoint folder, so a stopped job
restarted with the same checkpoint resumes where it stopped.  Sinks are either
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writes keyed by the batch id (a replayed batch finds its committed output
and skips it, so nothing is written twice).
"""
