"""Intermediate tables and binary files in the folder that all executors share.

Spark writes tables there itself.  Formats Spark has no writer for (token
files, web archives) are written by tasks through :mod:`pyarrow.fs`, which
reaches the same stores by URI.  A task writes each file under a name of its
own and reports it in the rows it returns; Spark commits the rows of one
attempt per partition, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from lograft.session import ship_package, work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder URI below ``spark.checkpoint.dir`` for one run; also makes the package importable by tasks."""
    ship_package(spark)
    folder = work_dir(spark, name)
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table below ``folder`` and read it back: computed once, and safe from lost executors."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file(folder: str, suffix: str):
    """Open a new, uniquely named binary file below ``folder``; returns its URI and the stream."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for range reads."""
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
