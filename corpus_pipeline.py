"""From raw documents to a training mix, in stages that each store their result.

A stage takes (spark, docs, sf_dir), works on all documents that the stage
before it kept, and returns those that stay, with the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm import languages
from gravida.llm.contamination import mark_contamination
from gravida.llm.frames import checkpoint_dir, read, small_side, stored
from gravida.llm.line_windows import remove_repeated_lines
from gravida.llm.mixing import mix_sources, word_count
from gravida.llm.similar_texts import join_similar_texts

#: A text whose letter sequences are less common, next to what is usual in its likeliest language, is in none of them.
LEAST_LIKENESS = 0.6


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language known from the labelled ones; foreign, random, null and letterless texts go."""
    told = languages.identify_languages(docs, languages.fit(docs, "text", "lang", "doc_id"))
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("lang_likeness") >= LEAST_LIKENESS)
    return told.filter(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which nothing is left go."""
    cut = remove_repeated_lines(docs)
    left = cut.filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, chosen by a hash of its id and text.

    Ids may be null or repeated, so that hash tells the documents apart; of rows
    that repeat both id and text, one stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = stored(join_similar_texts(keyed.select("_key", "text"), identity="_key"))
    others = groups.filter(F.col("component") != F.col("_key")).select("_key").distinct()
    left = keyed.join(small_side(others), "_key", "left_anti")
    again = small_side(groups.groupBy("_key").agg(F.count("*").alias("_rows")).filter("_rows > 1").select("_key"))
    once = left.join(again, "_key", "left_anti").unionByName(left.join(again, "_key", "left_semi").dropDuplicates(["_key"]))
    return once.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    marked = mark_contamination(docs, read(spark, sf_dir, "benchmark"))
    return marked.filter(F.size("leaks") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered by copy."""
    mixed = mix_sources(docs.withColumn("size", word_count("text")), "size")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return mixed.filter(F.col("copies") > 0).select(*docs.columns, copies)


STAGES = [
    ("languages", keep_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark items", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir, each stored in a new folder of the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
