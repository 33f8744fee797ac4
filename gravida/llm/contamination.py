"""Find passages of benchmark items in documents.

For an item of n words, windows of n words of a document get a SimHash
fingerprint of their words, and so has the item. Fingerprints are cut into one
block more than the bits they may differ in, so that any pair within the radius
agrees in at least one block; equal blocks give the candidates. They are
verified by the exact similarity of their word shingles, weighted by how often
each occurs.

A window that shares too few shingles with all items together can't reach the
similarity, so no fingerprint is made for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gravida.llm.frames import read
from gravida.llm.shingles import Lookup, Words, text_runs, windows

WIDTH = 5
SIMILARITY = 0.75
#: Fingerprints of 64 bits may differ in this many.
RADIUS = 20
#: So many items go to the executors at once; more are searched for in several passes.
ITEMS_AT_ONCE = 20_000

_BITS = np.arange(64, dtype=np.uint64)
_BLOCK_BITS = 64 // (RADIUS + 1)
_BLOCKS = np.arange(RADIUS + 1, dtype=np.uint64)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 per hash and bit."""
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def _blocks(fingerprint: np.uint64) -> list[int]:
    """The value of each block, after the block's number."""
    values = (fingerprint >> (_BLOCKS * np.uint64(_BLOCK_BITS))) & np.uint64((1 << _BLOCK_BITS) - 1)
    return (values | (_BLOCKS << np.uint64(_BLOCK_BITS))).tolist()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller count of each shingle, divided by the sum of the larger ones."""
    (in_a, n_a), (in_b, n_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n_a[i], n_b[j]).sum())
    return shared / max(len(a) + len(b) - shared, 1)


class Items:
    """Benchmark items with an index of their fingerprints' blocks for each length."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.shingles, self.prints = [], [], []
        self.index: dict[int, dict[int, list[int]]] = {}
        for first, data, offsets in text_runs(pa.array(texts, pa.string()), lower=True):
            words = Words(data, offsets)
            hashes = words.hashes()
            for i in range(len(offsets) - 1):
                own = hashes[words.bounds[i] : words.bounds[i + 1]]
                if len(own) < WIDTH:
                    continue
                fingerprint = _fingerprints(_signs(own).sum(axis=0)[None])[0]
                for block in _blocks(fingerprint):
                    self.index.setdefault(len(own), {}).setdefault(block, []).append(len(self.ids))
                self.ids.append(ids[first + i])
                self.shingles.append(windows(own, WIDTH))
                self.prints.append(fingerprint)
        self.known = Lookup(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))

    def matches(self, hashes: np.ndarray, shingles: np.ndarray, known: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """For each item found: (similarity, first word, words) of its best window in a document."""
        best: dict[int, tuple[float, int, int]] = {}
        held = np.concatenate(([0], np.cumsum(known)))
        sums = None
        for length, index in self.index.items():
            full = length - WIDTH + 1
            n = min(full, len(shingles))
            least = math.ceil(SIMILARITY * (n + full) / (1 + SIMILARITY) - 1e-9)
            starts = np.flatnonzero(held[n:] - held[:-n] >= least)
            if not len(starts):
                continue
            if sums is None:
                sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_signs(hashes), axis=0, dtype=np.int32)))
            words = n + WIDTH - 1
            for start, fingerprint in zip(starts.tolist(), _fingerprints(sums[starts + words] - sums[starts]), strict=True):
                for i in {i for block in _blocks(fingerprint) for i in index.get(block, ())}:
                    if int(fingerprint ^ self.prints[i]).bit_count() <= RADIUS:
                        similarity = weighted_similarity(shingles[start : start + n], self.shingles[i])
                        if similarity >= SIMILARITY and similarity > best.get(i, (0,))[0]:
                            best[i] = (similarity, start, words)
        return best

    def search(self, texts: pa.Array) -> Iterator[tuple[int, dict[int, tuple[float, int, int]]]]:
        """(row, matches) for the texts that hold an item."""
        for first, data, offsets in text_runs(texts, lower=True):
            words = Words(data, offsets)
            hashes = words.hashes()
            shingles = windows(hashes, WIDTH)
            known = np.zeros(len(shingles), dtype=bool)
            known[self.known.find(shingles)[0]] = True
            for row in np.unique(np.searchsorted(words.bounds, np.flatnonzero(known), side="right") - 1).tolist():
                a, b = int(words.bounds[row]), int(words.bounds[row + 1])
                if b - a >= WIDTH:
                    last = b - WIDTH + 1
                    if found := self.matches(hashes[a:b], shingles[a:last], known[a:last]):
                        yield first + row, found


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """docs with leaks added: an array of (item, similarity, first_word, words), empty for a clean text.

    Items of fewer than five words are too short to tell and match nothing, as
    do null and empty texts. Of several windows that match an item, the most
    similar one counts, then the first. A column of docs named leaks is replaced.
    """
    leak = T.StructType(
        [
            T.StructField("item", benchmark.schema[item].dataType),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("words", T.LongType()),
        ]
    )
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(T.ArrayType(leak)))
    names, schema = docs.columns, docs.schema
    benchmark = benchmark.select(F.col(item).alias("item"), F.col("text")).filter(F.col("text").isNotNull())
    passes = math.ceil(benchmark.count() / ITEMS_AT_ONCE)
    for part in range(passes):
        rows = benchmark.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        items = Items([r["item"] for r in rows], [r["text"] for r in rows])

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = batch["leaks"].to_pylist()
                for row, found in items.search(batch[text]):
                    leaks[row] += [
                        {"item": items.ids[i], "similarity": s, "first_word": at, "words": n}
                        for i, (s, at, n) in sorted(found.items())
                    ]
                leaks = pa.array(leaks, batch.schema.field("leaks").type)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], leaks], names)

        docs = docs.mapInArrow(search, schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read(spark, sf_dir, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.similarity", "leak.first_word", "leak.words"
    )
