"""The stages of the corpus pipeline on odd rows, and operators on tables with columns named like their own.

All texts are made up for the tests.
"""

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from gravida.llm import contamination, line_windows, mixing, secrets

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, i int"
SYLLABLES = {"xx": "ka lo mi ne pu ra", "yy": "sch ung ein ber ach tz"}


def text(seed: int, lang: str, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", 1, 7) for i, t, lang in rows], COLUMNS).repartition(3)


def test_only_known_languages_stay(spark):
    rows = [(i, text(i, lang, 3 + i % 90), lang) for i in range(200) for lang in SYLLABLES]
    rng = random.Random(1)
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах.", "すべての人間は、生れながらにして自由である。"]
    foreign += [" ".join("".join(rng.choices("bcdfghjqvwxyz", k=7)) for _ in range(n)) for n in (5, 50, 500)]
    rows += [(None, t, None) for t in [*foreign, None, "", "12 34"]]
    kept = pipeline.keep_languages(spark, frame(spark, rows), "")
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert sorted(r.text for r in kept.collect()) == sorted(t for i, t, _ in rows if i is not None)


def test_one_of_each_group_stays(spark):
    near = text(1, "xx", 100)
    rows = [(5, near), (None, near + " end"), (None, near + " other"), (9, near), (9, near), (9, "start " + near)]
    rows += [(9, text(2, "xx")), (9, text(2, "xx")), (None, text(3, "xx")), (None, text(4, "xx"))]
    kept = [r.text for r in pipeline.keep_one_of_similar(spark, frame(spark, [(i, t, None) for i, t in rows]), "").collect()]
    assert sorted(t for t in kept if near not in t) == sorted(text(i, "xx") for i in (2, 3, 4))
    assert len(kept) == 4


@pytest.mark.parametrize("names", [["words", "whole", "filled", "stratum", "cut", "kinds"], ["hits", "covered", "leaks", "id", "w", "key", "n"]])
def test_columns_named_like_inner_ones_pass_through(spark, names):
    lines = "\n".join(text(i, "yy", 8) for i in range(4))
    rows = [(i, lines if i < 2 else text(i, "xx"), "s") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({n: F.col("doc_id") * 10 for n in names}).withColumn("last", F.lit(1))
    benchmark = spark.createDataFrame([(1, lines)], "item_id long, text string")
    results = {
        "copies": mixing.mix_sources(docs, "doc_id"),
        "n_removed": line_windows.remove_repeated_lines(docs),
        "leaks": contamination.mark_contamination(docs, benchmark),
        "secrets": secrets.find_secrets(docs),
    }
    for added, result in results.items():
        got = result.collect()
        assert len(got) == len(rows) and added in result.columns
        for r in got:
            assert all(r[n] == r.doc_id * 10 for n in names if n != added)
