"""Remove passages that repeat across documents, found by windows of three lines.

Every three consecutive lines that hold more than blanks are hashed. Of equal
windows in the whole table the first (by document id, then position) stays; the
lines of all later ones go, where overlapping windows merge into one passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side

WINDOW = 3


def _windows(docs: DataFrame, text: str, identity: str, width: int) -> DataFrame:
    """A row (id, text_hash, from, to, window) for each window: its first and last line, and its hash."""
    numbered = F.transform(F.split(F.col(text), "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")))

    def line(i: Column, k: int) -> Column:
        return F.get(F.col("lines"), (i + k).cast("int"))

    window = F.transform(
        F.sequence(F.lit(0), F.size("lines") - width),
        lambda i: F.struct(
            line(i, 0)["at"].alias("from"),
            line(i, width - 1)["at"].alias("to"),
            F.xxhash64(*[line(i, k)["line"] for k in range(width)]).alias("window"),
        ),
    )
    return (
        docs.select(
            F.col(identity).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            F.filter(numbered, lambda x: x["line"] != "").alias("lines"),
        )
        .filter(F.size("lines") >= width)
        .select("id", "text_hash", F.explode(window).alias("w"))
        .select("id", "text_hash", "w.*")
    )


def remove_repeated_lines(
    docs: DataFrame, text: str = "text", identity: str = "doc_id", width: int = WINDOW
) -> DataFrame:
    """docs with `text` cut, and with n_lines and n_removed (lines before, lines taken out) added.

    Texts with fewer than `width` filled lines stay as they are, null and empty
    ones included. Rows that repeat both id and text count as one document; null
    ids come first. Columns of docs named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    windows = _windows(docs, text, identity, width)
    place = F.struct("id", "text_hash", "from")
    ends = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = small_side(ends.filter(~F.col("first").eqNullSafe(F.col("last"))).select("window", "first"))
    later = windows.join(repeated, "window").filter(~place.eqNullSafe(F.col("first")))
    hits = later.groupBy(F.col("id").alias("_hit_id"), F.col("text_hash").alias("_hit_text")).agg(
        F.collect_set(F.struct("from", "to")).alias("_hits")
    )
    same = F.col(identity).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(text) == F.col("_hit_text"))
    covered = F.array_distinct(F.flatten(F.transform("_hits", lambda x: F.sequence(x["from"], x["to"]))))
    lines = F.split(F.col(text), "\n")
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return (
        docs.join(hits, same, "left")
        .withColumn("_covered", covered)
        .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(n_lines))
        .withColumn("n_removed", F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")))
        .withColumn(text, F.when(F.col("_covered").isNull(), F.col(text)).otherwise(cut))
        .select(*docs.columns, "n_lines", "n_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))
