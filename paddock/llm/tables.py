"""Shared working tables: intermediate results that every executor can read again."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder on storage that driver and executors share.

    It lies in the session's checkpoint folder, or in the warehouse where none is set.
    """
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/paddock-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to a new shared table and read it back.

    This cuts the lineage: later steps, and tasks repeated after an executor is lost, read the
    written rows instead of computing them again.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """The table of this name in a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Spark keeps its Python workers for later tasks, and without this they keep what they once used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
