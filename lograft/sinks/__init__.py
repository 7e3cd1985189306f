"""Writers: partition-replacing Parquet tables, quarantines, JSON lines, versions."""
