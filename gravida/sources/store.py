"""A keyed table on plain Parquet that merges loads and survives a stop at any point.

Rows are spread over hash buckets of their key.  A write never touches files
that a reader can see: it puts the new content of the touched buckets into a
new folder below ``data`` and then publishes a small numbered file below
``snapshots`` that names the folder of every bucket.  The table is what the
highest snapshot names, so a write that stops earlier leaves the table as it
was, and running it again completes it.  The snapshot also keeps the number
of buckets, which is fixed by the first write.

Merging is idempotent: the newest version per key does not change when the
same rows arrive again, so a replayed load or micro-batch changes nothing.

Folders that no snapshot in use names any more stay in place for readers that
still hold them; :func:`replaced_folders` lists them for the table's owner.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gravida.operators.quality import latest_versions

BUCKET = "_bucket"


@dataclass(frozen=True)
class Snapshot:
    """One state of a table: its columns and the folder of each bucket that has rows."""

    number: int
    buckets: int
    schema: T.StructType
    folders: dict[int, str]


def _open(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _open(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def latest_snapshot(spark: SparkSession, store_path: str) -> Snapshot | None:
    """The table's current state; None before its first write was published."""
    numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{store_path}/snapshots") if n.endswith(".json")]
    if not numbers:
        return None
    fs, file = _open(spark, f"{store_path}/snapshots/{max(numbers)}.json")
    stream = fs.open(file)
    try:
        state = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    folders = {int(b): f for b, f in state["folders"].items()}
    return Snapshot(max(numbers), state["buckets"], T.StructType.fromJson(state["schema"]), folders)


def publish(spark: SparkSession, store_path: str, snapshot: Snapshot) -> None:
    """Make ``snapshot`` the table's state; raises if another write was faster."""
    state = {"buckets": snapshot.buckets, "schema": snapshot.schema.jsonValue(), "folders": snapshot.folders}
    fs, draft = _open(spark, f"{store_path}/snapshots/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()
    final = _open(spark, f"{store_path}/snapshots/{snapshot.number}.json")[1]
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{store_path}: another write published snapshot {snapshot.number} first")


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, key: str, buckets: int) -> set[int]:
    """Buckets that the keys of ``rows`` fall in: at most ``buckets`` small numbers."""
    return {r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect()}


def read_buckets(spark: SparkSession, store_path: str, snapshot: Snapshot, only: set[int] | None = None) -> DataFrame:
    folders = [f for b, f in snapshot.folders.items() if only is None or b in only]
    if not folders:
        return spark.createDataFrame([], snapshot.schema)
    return spark.read.schema(snapshot.schema).parquet(*[f"{store_path}/{f}" for f in folders])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The table as last published."""
    snapshot = latest_snapshot(spark, store_path)
    if snapshot is None:
        raise FileNotFoundError(f"{store_path} holds no published table")
    return read_buckets(spark, store_path, snapshot)


def replace_buckets(
    spark: SparkSession,
    store_path: str,
    rows: DataFrame,
    key: str,
    touched: set[int],
    before: Snapshot | None,
    buckets: int,
) -> None:
    """Let ``rows`` be the whole content of the ``touched`` buckets; the others stay.

    Rows are written through a rebalance by bucket: adaptive execution splits
    a bucket that outgrew its share over several tasks and packs small ones.
    """
    folder = f"data/{uuid.uuid4().hex}"
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets))
    placed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{store_path}/{folder}")
    folders = {b: f for b, f in before.folders.items() if b not in touched} if before else {}
    for name in _names(spark, f"{store_path}/{folder}"):
        if name.startswith(f"{BUCKET}="):
            folders[int(name.split("=")[1])] = f"{folder}/{name}"
    publish(spark, store_path, Snapshot(before.number + 1 if before else 0, buckets, rows.schema, folders))


def merge_latest(
    spark: SparkSession,
    store_path: str,
    load: DataFrame,
    key: str,
    order: str = "loaded_at",
    buckets: int = 64,
) -> DataFrame:
    """Merge ``load`` into the table at ``store_path``; newer ``order`` wins.

    Returns the stored table.  ``buckets`` counts only for the first write;
    choose it so that one bucket is a few hundred megabytes at the expected
    size.  Later merges take the number that the table keeps.
    """
    before = latest_snapshot(spark, store_path)
    if before:
        buckets = before.buckets
    touched = touched_buckets(load, key, buckets)
    if before and not touched:
        return read_buckets(spark, store_path, before)
    rows = load
    if before:
        rows = read_buckets(spark, store_path, before, touched).unionByName(load)
    replace_buckets(spark, store_path, latest_versions(rows, key, order), key, touched, before, buckets)
    return read_store(spark, store_path)


def replaced_folders(spark: SparkSession, store_path: str) -> list[str]:
    """Data folders that the current table no longer reads, also those of stopped writes."""
    snapshot = latest_snapshot(spark, store_path)
    used = {f.split("/")[1] for f in snapshot.folders.values()} if snapshot else set()
    return [f"{store_path}/data/{n}" for n in _names(spark, f"{store_path}/data") if n not in used]
