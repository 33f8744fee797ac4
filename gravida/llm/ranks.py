"""Number the rows of each group in order, however many rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravida.llm.frames import written

#: monotonically_increasing_id holds the partition's number above this many bits.
PARTITION_BITS = 33


def ranked(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """rows with `rank`, counted from 0 within `key` by `order`, and `n`, the number of rows of that key.

    The rows are dealt by range over key and order and sorted there, so one key
    spreads over as many tasks as its rows need. What each partition holds of a
    key is counted, and the counts of the partitions before it shift its rows.
    Null is a key like any other; rows that are equal in `order` are numbered in
    any order.
    """
    dealt = rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
    dealt = written(dealt.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", PARTITION_BITS)
    runs = dealt.groupBy(F.col(key).alias("_key"), part.alias("_part")).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_held")
    )
    whole = Window.partitionBy("_key")
    before = F.sum("_held").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "_key", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_held").over(whole).alias("n")
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (part == F.col("_part"))
    return dealt.join(runs, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "n")
