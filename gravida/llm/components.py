"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.llm.frames import gathered, stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the columns a and b; component is its smallest reachable node.

    Every round ties the larger neighbours of each node, then the smaller ones,
    to the smallest node around, until all nodes hang on their component's
    smallest. Nodes with many links are only ever aggregated, never collected.
    """
    links = links.filter(F.col("a") != F.col("b"))
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, _state(links)
    while now != before:
        rows = 2 * now[0]
        links = gathered(links, rows)
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(gathered(large.distinct(), rows))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
        links = stored(gathered(small.select("x.*").filter(F.col("u") != F.col("v")).distinct(), rows))
        before, now = now, _state(links)
    links = gathered(links, now[0])
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v"), F.col("v")).distinct()
    )
