"""Cut long strings that occur elsewhere out of texts.

A string of 400 bytes holds an anchor: of its 32-byte pieces, the one with the
least hash. Equal strings have it at the same place, so their occurrences meet
under the hash of the bytes on the anchor's longer side. Neighbouring strings
with the same anchor and side form a run. Most runs are alone under their hash
and done with. Of the others, those that are equal as a whole repeat each other
in full; one run of each content stays, and the strings of these are compared
with each other by hashes of all their bytes.

Sorting suffixes instead would bring all texts with a common passage into one
task. Here a passage that many texts share in full counts once, however many they
are, and what is still too much for a task is dealt out by the hashes of its
strings, into at most as many parts as a run has strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side, stored, written
from gravida.llm.shingles import BYTES, Parts, text_runs

LENGTH, PIECE = 400, 32
#: A task compares the strings of about this many runs.
RUNS_AT_ONCE = 20_000

_PLACE = np.uint64((1 << 28) - 1)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row, key, content, start, n) of the runs: n strings from start on, counted in the row's bytes."""
    for first, data, offsets in text_runs(texts):
        if len(data) < LENGTH:
            continue
        parts, at = Parts(data, BYTES), np.arange(len(data) - PIECE + 1)
        pieces = (parts.part(at, at + PIECE) & ~_PLACE) | at.astype(np.uint64)
        anchor = (_window_least(pieces, LENGTH - PIECE + 1) & _PLACE).astype(np.int64)
        start = np.arange(len(anchor))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
        inside = start + LENGTH <= offsets[row + 1]
        start, anchor, row = start[inside], anchor[inside], row[inside]
        if not len(start):
            continue
        after = anchor - start <= LENGTH // 2
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (after[1:] != after[:-1]) | (row[1:] != row[:-1])))
        place = np.flatnonzero(new)
        start, anchor, row, after = start[place], anchor[place], row[place], after[place]
        half = LENGTH // 2
        side = np.where(after, anchor, anchor - half)
        key = parts.part(side, side + half) ^ after.astype(np.uint64)
        n = np.diff(np.append(place, len(new)))
        content = parts.part(start, start + n - 1 + LENGTH)
        yield first, row, key.view(np.int64), content.view(np.int64), start - offsets[row], n


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, row, *run in _runs(batch["text"]):
            rows = pa.array(first + row)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["text_hash"].take(rows), *map(pa.array, run)],
                ["id", "text_hash", "key", "content", "start", "n"],
            )


def _list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the strings of each listed run, dealt to tasks by the run's key."""
    for batch in batches:
        names = ["task", "id", "text_hash", "start", "places", "strings"]
        for first, data, offsets in text_runs(batch["text"]):
            parts, out = Parts(data, BYTES), {x: [] for x in names}
            for i in range(len(offsets) - 1):
                for run in batch["runs"][first + i].as_py():
                    at = int(offsets[i]) + run["start"] + np.arange(run["n"])
                    strings, places = parts.part(at, at + LENGTH), np.arange(run["n"], dtype=np.int32)
                    many = min(-(-run["alike"] // RUNS_AT_ONCE), LENGTH)
                    dealt = strings % np.uint64(many)
                    for part in np.unique(dealt).tolist() if many > 1 else [0]:
                        own = dealt == part
                        out["task"].append(hash((run["key"], part)) if many > 1 else run["key"])
                        out["id"].append(first + i)
                        out["start"].append(run["start"])
                        out["places"].append(places[own].tobytes() if many > 1 else None)
                        out["strings"].append(strings[own].tobytes())
            rows = pa.array(out["id"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out["task"], pa.int64()),
                    batch["id"].take(rows),
                    batch["text_hash"].take(rows),
                    pa.array(out["start"], pa.int64()),
                    pa.array(out["places"], pa.binary()),
                    pa.array(out["strings"], pa.binary()),
                ],
                names,
            )


def _repeated(table: pa.Table) -> pa.Table:
    """(id, text_hash, from, to): stretches covered by strings that occur twice among the task's."""
    strings = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["strings"]]
    sizes = [len(x) for x in strings]
    places = [
        np.arange(n) if x.as_py() is None else np.frombuffer(x.as_buffer(), np.int32).astype(np.int64)
        for n, x in zip(sizes, table["places"], strict=True)
    ]
    _, number, count = np.unique(np.concatenate(strings), return_inverse=True, return_counts=True)
    twice = count[number] > 1
    owner = np.repeat(np.arange(len(sizes)), sizes)[twice]
    at = (np.concatenate(places) + np.repeat(table["start"].to_numpy(), sizes))[twice]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + LENGTH)))[: len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    rows = pa.array(owner[first])
    return pa.table(
        {
            "id": table["id"].take(rows),
            "text_hash": table["text_hash"].take(rows),
            "from": at[first],
            "to": at[last] + LENGTH if len(first) else at[first],
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the covered stretches out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found, copied in zip(batch["text"], batch["found"], batch["copied"].to_pylist(), strict=True):
            data = text.as_py().encode() if text.is_valid else b""
            stretches = [(0, len(data))] if copied and len(data) >= LENGTH else sorted((x["from"], x["to"]) for x in found.as_py() or ())
            merged: list[list[int]] = []
            for start, end in stretches:
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for pair in merged for x in pair), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(merged))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"],
        )


def cut_repeated_strings(docs: DataFrame, text: str = "text", identity: str = "doc_id") -> DataFrame:
    """(identity, kept, n_removed, n_spans) per row: the remaining bytes, and what went in how many stretches.

    Every byte of the UTF-8 text goes that is covered by a string of 400 bytes
    which also starts anywhere else, in the same text or another. A null text is
    empty; texts under 400 bytes stay whole. kept is binary, as a stretch may end
    within a character.
    """
    kind = docs.schema[identity].dataType.simpleString()
    docs = docs.select(F.col(identity).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    # Of equal texts one is searched; all of them go, being each other's copies.
    long = docs.filter(F.octet_length("text") >= LENGTH).select("id", "text_hash")
    copies = long.groupBy("text_hash").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
    copies = small_side(copies.select(F.col("text_hash").alias("copy_hash"), "first"))
    marked = docs.join(copies, F.col("text_hash") == F.col("copy_hash"), "left")
    searched = marked.filter(F.col("copy_hash").isNull() | F.col("id").eqNullSafe(F.col("first")))
    searched = searched.select("id", "text_hash", "text")

    runs = searched.mapInArrow(_list_runs, f"id {kind}, text_hash long, key long, content long, start long, n long")
    alike = runs.groupBy("key").agg(F.count("*").alias("alike")).filter(F.col("alike") > 1).select("key")
    runs = written(runs.join(stored(alike), "key"))
    contents = runs.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(F.struct("id", "text_hash", "start", "n")).alias("run"))
    contents = written(contents)
    # Equal runs repeat each other from start to end.
    whole_runs = runs.join(contents.filter("times > 1").select("key", "content"), ["key", "content"])
    whole_runs = whole_runs.select("id", "text_hash", F.col("start").alias("from"), (F.col("start") + F.col("n") - 1 + LENGTH).alias("to"))

    alike = stored(contents.groupBy("key").agg(F.count("*").alias("alike")).filter(F.col("alike") > 1))
    tasks = (alike.agg(F.sum("alike")).first()[0] or 0) // RUNS_AT_ONCE + 1
    listed = contents.join(alike, "key").select("run.id", "run.text_hash", F.struct("key", "run.start", "run.n", "alike").alias("run"))
    listed = listed.groupBy("id", "text_hash").agg(F.collect_list("run").alias("runs"))
    listed = listed.select(F.col("id").alias("i"), F.col("text_hash").alias("h"), "runs")
    same = F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h"))
    # Both joins take the same columns of all texts, so that Spark shuffles the texts once for the two.
    whole = marked.select("id", "text_hash", "text", F.col("copy_hash").isNotNull().alias("copied"))
    strings = whole.join(listed, same).select("id", "text_hash", "text", "copied", "runs").mapInArrow(
        _list_strings, f"task long, id {kind}, text_hash long, start long, places binary, strings binary"
    )
    found = strings.groupBy(F.pmod("task", F.lit(tasks))).applyInArrow(
        _repeated, f"id {kind}, text_hash long, from long, to long"
    )
    found = found.union(whole_runs).groupBy("id", "text_hash").agg(F.collect_list(F.struct("from", "to")).alias("found"))
    found = found.select(F.col("id").alias("i"), F.col("text_hash").alias("h"), "found")
    found = whole.join(found, same, "left").select("id", "text_hash", "text", "copied", "found")
    return found.mapInArrow(_cut, f"id {kind}, kept binary, n_removed long, n_spans long").withColumnRenamed("id", identity)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur elsewhere."""
    cut = cut_repeated_strings(read(spark, sf_dir, "documents"))
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
