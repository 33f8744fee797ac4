"""Storing intermediate tables and joining small ones."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of up to this many narrow rows may be sent to every executor.
SMALL_ROWS = 100_000
#: A task takes at least this many narrow rows, once every core has one.
TASK_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder of spark.checkpoint.dir; a local session without one gets a new folder."""
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if found:
        return found
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoint-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder, so that a lost executor costs a read."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """df, of about `rows` narrow rows, in no more partitions than these need.

    Each task of a shuffle leaves files. For small tables that are shuffled again
    and again, hundreds of tasks leave far more in files than the rows take.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS))


def written(df: DataFrame) -> DataFrame:
    """df as a Parquet table in a new folder of the shared checkpoint folder: compressed, and read by column."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, items: Column | None = None) -> DataFrame:
    """df, stored, marked for broadcast if it is small; otherwise the join shuffles it.

    `items` counts the values in a row where rows hold arrays.
    """
    df = stored(df)
    held = df.count() if items is None else df.agg(F.sum(items)).first()[0] or 0
    return F.broadcast(df) if held <= SMALL_ROWS else df


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
