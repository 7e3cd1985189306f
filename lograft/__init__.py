"""lograft: log, click-stream and changelog analytics on Spark DataFrames.

Every operator takes and returns DataFrames (or Columns) so that Catalyst sees
the whole plan: filters and projections reach the Parquet scan, aggregates run
partial-then-final, and joins pick their strategy from checked sizes.
"""

__version__ = "0.1.0"
