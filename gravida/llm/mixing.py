"""Mix sources of documents to target weights by Pareto order sampling.

Every source gets a share of the mix in proportion to its weight, but never
more than `max_repeats` times its own words; what a full source leaves is
shared among the others by weight. Within a source, longer documents are
repeated rather more than short fragments. Each document first gets the whole
copies that are certain. The rest p of its expected copies is drawn: with a
random number u, documents are ranked by (u / (1 - u)) / (p / (1 - p)), and
the lowest ranks are taken until the words reach the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side, stored

#: Ranks are cut at one of so many places; a document's place depends on its rank alone.
PLACES = 4096
#: Size classes (powers of two) ranked together.
CLASSES_TOGETHER = 3


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_to_caps(df: DataFrame, by: list[str], weight: str, cap: str, total: str) -> DataFrame:
    """Add `filled`: `total` shared by `weight` within `by`, where no row gets more than its `cap`.

    Rows are filled in the order of cap / weight: while an equal level would
    overflow a row, it gets its cap; the rest share one level.
    """
    each = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    order = each.orderBy("_full_at", "_tie")
    so_far, to_come = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    full_at = F.coalesce(F.try_divide(F.col(cap), F.col(weight)), F.lit(0.0))
    left = F.col(total) - F.coalesce(F.sum(cap).over(so_far), F.lit(0.0))
    return (
        df.withColumn("_full_at", full_at)
        .withColumn("_tie", F.monotonically_increasing_id())
        .withColumn("_level", F.try_divide(left, F.sum(weight).over(to_come)))
        .withColumn("_common", F.max(F.when(F.col("_level") < F.col("_full_at"), F.col("_level"))).over(each))
        .withColumn("filled", F.least(F.col(cap), F.coalesce(F.col("_common") * F.col(weight), F.col(cap))))
        .drop("_full_at", "_tie", "_level", "_common")
    )


def source_targets(words: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Target words per source from a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn. The table
    has one row per source, so its windows are small.
    """
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = words.select(
        "source",
        "source_size",
        weight.alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
        (F.sum("source_size").over(Window.partitionBy(F.lit(0))) * float(share)).alias("total"),
    )
    return fill_to_caps(full, [], "weight", "cap", "total").select(
        "source", "source_size", F.col("filled").alias("target")
    )


def _draw(docs: DataFrame, identity: Sequence[str], seed: int) -> Column:
    """The place of a document's rank, 0 to PLACES - 1."""
    bits = F.shiftrightunsigned(F.xxhash64(*[F.col(c) for c in identity], F.lit(seed)), 11)
    u = (bits.cast("double") + 0.5) / float(1 << 53)
    odds = F.try_divide(u / (1 - u), F.col("_p") / (1 - F.col("_p")))
    return F.coalesce(F.floor(odds / (1 + odds) * PLACES), F.lit(PLACES)).cast("int")


def mix_sources(
    docs: DataFrame,
    size: str,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 20,
) -> DataFrame:
    """Add source_size, target (both of the row's source) and copies to every row of docs.

    `size` names a column of words per document; null counts as 0. Rows with an
    equal identity are drawn alike. Rows of size 0 get the copies of their
    source's smallest documents, which add no words. An empty table gives an
    empty one. Columns of docs named like the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    drawn_by = {f"_identity{i}": F.col(c) for i, c in enumerate(identity)}
    # The rows travel in one column, so that none of theirs is taken for one of the plan's.
    sized = docs.select(
        F.struct(*docs.columns).alias("_row"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
        F.col(source).alias("_source"),
        *[c.alias(name) for name, c in drawn_by.items()],
    ).withColumn("_class", F.length(F.bin("_size")))

    classes = sized.groupBy("_source", "_class").agg(F.sum("_size").cast("double").alias("words"))
    classes = stored(classes)
    totals = classes.groupBy(F.col("_source").alias("source")).agg(F.sum("words").cast("long").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, max_repeats))
    plan = classes.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        "source",
        F.col("_class").alias("size_class"),
        "words",
        "source_size",
        "target",
        (F.col("words") * (1 + F.log2(F.col("_class").cast("double")))).alias("weight"),
        (F.col("words") * float(max_repeats)).alias("cap"),
    )
    expected = F.coalesce(F.try_divide(F.col("filled"), F.col("words")), F.lit(0.0))
    plan = (
        fill_to_caps(plan, ["source"], "weight", "cap", "target")
        .withColumn("whole", F.floor(expected + 1e-9).cast("int"))
        .withColumn("_p", F.greatest(expected - F.col("whole"), F.lit(0.0)))
        .withColumn("stratum", F.floor(F.col("size_class") / CLASSES_TOGETHER))
    )
    plan = small_side(plan.drop("weight", "cap"))

    match = F.col("_source").eqNullSafe(F.col("source_of")) & (F.col("_class") == F.col("size_class"))
    ranked = sized.join(plan.withColumnRenamed("source", "source_of"), match, "left")
    ranked = ranked.withColumn("_place", _draw(ranked, list(drawn_by), seed))

    # Words at each place of a source and stratum: at most PLACES rows for each.
    places = (
        ranked.filter((F.col("_p") > 0) & (F.col("_size") > 0))
        .groupBy("source_of", "stratum", "_place")
        .agg(F.sum("_size").cast("double").alias("words"))
        .groupBy("source_of", "stratum")
        .agg(F.array_sort(F.collect_list(F.struct("_place", "words"))).alias("places"))
    )
    drawn = F.col("filled") - F.col("whole") * F.col("words")
    goals = plan.groupBy(F.col("source").alias("s"), F.col("stratum").alias("t")).agg(F.sum(drawn).alias("goal"))
    strata = places.join(goals, F.col("source_of").eqNullSafe(F.col("s")) & (F.col("stratum") == F.col("t")))
    cuts = small_side(_cuts(strata))

    at = F.col("source_of").eqNullSafe(F.col("cut_source")) & (F.col("stratum") == F.col("cut_stratum"))
    extra = (F.col("_p") > 0) & (F.col("_place") <= F.coalesce(F.col("cut"), F.lit(-1)))
    return ranked.join(cuts, at, "left").select(
        "_row.*",
        "source_size",
        "target",
        (F.col("whole") + extra.cast("int")).alias("copies"),
    )


def _cuts(strata: DataFrame) -> DataFrame:
    """The last place taken in each stratum of each source.

    Strata follow each other from the longest documents to the shortest, and
    each makes up for what those before it took too much or too little. A
    place is taken if that brings the words nearer to the goal.
    """
    by_source = strata.groupBy("source_of").agg(
        F.sort_array(F.collect_list(F.struct("stratum", "goal", "places")), asc=False).alias("strata")
    )

    def take(state: Column, place: Column) -> Column:
        more = state["open"] & (state["taken"] + place["words"] / 2 <= state["goal"])
        return F.struct(
            F.when(more, state["taken"] + place["words"]).otherwise(state["taken"]).alias("taken"),
            F.when(more, place["_place"]).otherwise(state["cut"]).alias("cut"),
            more.alias("open"),
            state["goal"].alias("goal"),
        )

    def fill(state: Column, stratum: Column) -> Column:
        goal = state["goal"] + stratum["goal"]
        start = F.struct(
            state["taken"].alias("taken"), F.lit(-1).alias("cut"), F.lit(True).alias("open"), goal.alias("goal")
        )
        end = F.aggregate(stratum["places"], start, take)
        cut = F.struct(stratum["stratum"].alias("stratum"), end["cut"].alias("cut"))
        return F.struct(
            end["taken"].alias("taken"), goal.alias("goal"), F.concat(state["cuts"], F.array(cut)).alias("cuts")
        )

    none = F.struct(
        F.lit(0.0).alias("taken"),
        F.lit(0.0).alias("goal"),
        F.expr("cast(array() as array<struct<stratum: bigint, cut: int>>)").alias("cuts"),
    )
    return by_source.select(
        F.col("source_of").alias("cut_source"), F.explode(F.aggregate("strata", none, fill)["cuts"]).alias("at")
    ).select("cut_source", F.col("at.stratum").alias("cut_stratum"), F.col("at.cut").alias("cut"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(stored(docs), "size")
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
