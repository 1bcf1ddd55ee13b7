"""Folders for rows that a job writes and reads again."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder below the one that all executors share.

    That is the session's ``spark.checkpoint.dir``. A local session without that
    setting gets a temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    return f"{root or tempfile.mkdtemp(prefix='eventide-')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def written_once(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once and kept in a new folder until the block ends."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
