"""Identify languages by string kernels.

Two texts are alike by the byte n-grams of one to four bytes that both hold,
counted once each and divided by the geometric mean of their numbers (the
blended spectrum presence kernel). The Nyström method stands for a text by its
kernel values with landmark texts, and kernel ridge regression gives each
language a score against the rest. As both are linear in the n-grams present,
a batch of texts is scored by one matrix product.

These scores only compare languages. Whether a text is in any of them shows in how
common its n-grams are in the likeliest one. Longer texts also hold rarer n-grams,
so the figure is taken relative to what texts of the same size usually have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side
from gravida.llm.shingles import mix, text_runs

#: n-grams are told apart by this many bits of their hash.
BITS = 14
LONGEST = 4
#: The model is fitted on about this many texts of each language.
PER_LANGUAGE = 500
LANDMARKS = 240
RIDGE = 0.01
UNKNOWN = "und"
#: No size of text is expected to have less common n-grams than this.
LEAST_USUAL = 0.25
_ROWS = 128
#: Answers are returned for so many texts at once, which bounds memory.
_ANSWERS = 1024

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix of rows by n-gram) with 1 where a text holds the n-gram."""
    for first, data, offsets in text_runs(texts, lower=True):
        data = _LETTERS[data].astype(np.uint64)
        grams, value = [], np.zeros(len(data), dtype=np.uint64)
        for n in range(1, LONGEST + 1):
            value = (value[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
            salted = mix(value + np.uint64(n << 40))
            grams.append((salted >> np.uint64(64 - BITS)).astype(np.int32))
        for at in range(0, len(offsets) - 1, _ROWS):
            to = min(at + _ROWS, len(offsets) - 1)
            found = np.zeros((to - at, 1 << BITS), dtype=np.float32)
            for i in range(at, to):
                for n, gram in enumerate(grams):
                    found[i - at, gram[offsets[i] : max(offsets[i], offsets[i + 1] - n)]] = 1
            yield first + at, found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.packbits(x > 0).tobytes() for _, found in presence(batch["text"]) for x in found]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], ["lang", "grams"])


class Model:
    """Languages and, for each, a weight per n-gram and a constant."""

    def __init__(self, langs: list[str], weights: np.ndarray, constant: np.ndarray, common: np.ndarray, usual: tuple[float, float]):
        self.langs, self.weights, self.constant = langs, weights, constant
        #: Share of each language's texts that hold an n-gram; level and slope of its mean over a text's n-grams.
        self.common, self.usual = common, usual

    def scores(self, found: np.ndarray) -> np.ndarray:
        return found @ self.weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)) + self.constant

    def likeness(self, found: np.ndarray) -> np.ndarray:
        """How common the n-grams are in the language where they are most common; 1 is usual for that size."""
        held, log_size = commonness(found, self.common)
        return held / np.maximum(self.usual[0] + self.usual[1] * log_size, LEAST_USUAL)


def commonness(found: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The greatest mean share of texts that hold a row's n-grams, and the logarithm of their number."""
    size = np.maximum(found.sum(axis=1), 1)
    return (found @ common).max(axis=1) / size, np.log2(size)


def fit(docs: DataFrame, text: str, lang: str, identity: str, per_language: int = PER_LANGUAGE) -> Model:
    """Fit on about `per_language` texts of each language, chosen by a hash of the id.

    Only the n-gram bits of these texts reach the driver. Without any text with
    a language the model knows none.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = small_side(known.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")))
    chance = (F.xxhash64(F.col(identity), F.lit(6)).bitwiseAND(F.lit((1 << 30) - 1))) / float(1 << 30)
    sample = (
        known.select(F.col(lang).alias("lang"), F.col(text).alias("text"), chance.alias("chance"))
        .join(counts, "lang")
        .filter(F.col("chance") * F.col("n") < per_language)
        .select("lang", "text")
        .mapInArrow(_packed, "lang string, grams binary")
        .toPandas()
        .sort_values(["lang", "grams"], ignore_index=True)
    )
    langs = sorted(sample["lang"].unique())
    if not langs:
        none = np.zeros((1 << BITS, 0), np.float32)
        return Model([], none, np.zeros(0), none, (1.0, 0.0))
    bits = np.stack([np.frombuffer(x, np.uint8) for x in sample["grams"]])
    norms = np.sqrt(np.maximum(np.bitwise_count(bits).sum(axis=1), 1)).astype(np.float32)
    rng = np.random.default_rng(6)
    chosen = [
        rows[rng.permutation(len(rows))[: max(1, LANDMARKS // len(langs))]]
        for rows in (np.flatnonzero(sample["lang"] == x) for x in langs)
    ]
    chosen = np.concatenate(chosen)
    landmarks = np.unpackbits(bits[chosen], axis=1).astype(np.float32) / norms[chosen, None]

    kernel = np.concatenate(
        [np.unpackbits(bits[i : i + _ROWS], axis=1).astype(np.float32) @ landmarks.T for i in range(0, len(bits), _ROWS)]
    ) / norms[:, None]
    values, vectors = np.linalg.eigh(kernel[chosen].astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    inputs = np.concatenate((kernel @ root, np.ones((len(kernel), 1))), axis=1)
    targets = (sample["lang"].to_numpy()[:, None] == np.array(langs)).astype(float)
    penalty = RIDGE * np.eye(inputs.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(inputs.T @ inputs + penalty, inputs.T @ targets)

    by_rows = [np.unpackbits(bits[i : i + _ROWS], axis=1).astype(np.float32) for i in range(0, len(bits), _ROWS)]
    common = sum(x.T @ targets[i * _ROWS :][: len(x)].astype(np.float32) for i, x in enumerate(by_rows)) / targets.sum(axis=0)
    held, log_size = np.concatenate([commonness(x, common) for x in by_rows], axis=1)
    slope = ((log_size - log_size.mean()) * held).sum() / max(((log_size - log_size.mean()) ** 2).sum(), 1e-9)
    usual = float(held.mean() - slope * log_size.mean()), float(slope)
    return Model(langs, (landmarks.T @ (root @ solved[:-1])).astype(np.float32), solved[-1], common.astype(np.float32), usual)


def identify_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """docs with lang_pred, lang_score (0 to 1) and lang_likeness (1: usual for the language) added.

    A text that is null or has no letter gets `und` and 0, as does every text
    under a model that knows no language. Equal texts get equal answers. Columns
    of docs with the added names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_likeness")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(at, _ANSWERS) for x in batches for at in range(0, len(x), _ANSWERS)):
            texts = batch[text]
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            langs, best = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            likeness = np.zeros(len(batch))
            for first, found in presence(texts) if model.langs else ():
                scores = model.scores(found)
                rows = slice(first, first + len(found))
                langs[rows] = np.array(model.langs, dtype=object)[scores.argmax(axis=1)]
                best[rows], likeness[rows] = np.clip(scores.max(axis=1), 0, 1), model.likeness(found)
            langs[~lettered], best[~lettered], likeness[~lettered] = UNKNOWN, 0, 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(best, pa.float64()), pa.array(likeness, pa.float64())],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_likeness"],
            )

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("lang_score", F.lit(0.0)).withColumn("lang_likeness", F.lit(0.0)).schema
    return docs.mapInArrow(predict, schema)


def fold(identity: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(identity).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document by a model fitted on four of five folds."""
    docs = read(spark, sf_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit(docs.filter(~held_out), "text", "lang", "doc_id")
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )
