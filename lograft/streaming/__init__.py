"""Structured Streaming forms of the jobs.

Every stream reuses the batch column expressions, checkpoints its progress,
and writes in a replay-safe way: either Spark's file sink (exactly-once via
its commit log) or ``foreachBatch`` writing into a folder named by the batch
id with overwrite, so a re-run batch replaces its own output instead of
adding to it.
"""
