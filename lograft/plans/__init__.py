"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Publishing steps (partitioned writes, quarantine, routed outputs) are separate
functions so the same result can be inspected, tested or written.
"""
