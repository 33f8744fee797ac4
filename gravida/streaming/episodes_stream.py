"""Episode anchors kept current while visit and claim records stream in.

Each raw table is read as a stream.  Every micro-batch is first landed
(appended under its batch id, so a replay rewrites the same folder), then
the anchors of the members it touches are recomputed from everything landed
so far and replace those members' anchors in the stored anchor table.

A late record may split, merge or renumber its member's episodes; because a
member's anchors are always rebuilt from all of the member's landed rows,
the stored table converges to the batch result whatever the arrival order.
Membership rows are landed too but do not move anchors.

The anchors lie in a bucketed store (:mod:`gravida.sources.store`) by
member_id; an update replaces only the buckets of the touched members.  Each
batch reads everything landed before, so by default all waiting files make
one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators import episodes, visits
from gravida.sources import store
from gravida.sources.claims import CLAIMS_SCHEMAS, CLAIMS_TABLES, table_path
from gravida.streaming.claims_stream import stream_source

ANCHOR_COLUMNS = ("member_id", "n_preg", "fin_g", "ref_start", "kind")
ANCHOR_SCHEMA = "member_id bigint, n_preg int, fin_g date, ref_start date, kind string"


def _land(batch: DataFrame, landing: str, table: str, batch_id: int) -> None:
    """Append a batch under its id; a replayed batch overwrites its own folder."""
    batch.write.mode("overwrite").parquet(f"{landing}/{table}/batch_{batch_id}")


def _landed_all(spark: SparkSession, landing: str, table: str) -> DataFrame:
    path = f"{landing}/{table}"
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], CLAIMS_SCHEMAS[table])
    return spark.read.schema(CLAIMS_SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(path)


def touched_members(spark: SparkSession, landing: str, table: str, batch: DataFrame) -> DataFrame:
    """Members whose anchors a batch of ``table`` can move."""
    if table in ("primary_care", "hospital_claims"):
        return batch.select("member_id").distinct()
    if table == "secondary_codes":
        claims = _landed_all(spark, landing, "hospital_claims").select("claim_id", "member_id")
        return batch.select("claim_id").distinct().join(claims, "claim_id").select("member_id").distinct()
    return spark.createDataFrame([], "member_id bigint")


def member_anchors(spark: SparkSession, landing: str, members: DataFrame) -> DataFrame:
    """Anchors of ``members`` from every landed row (null member matches null)."""
    keys = members.select(F.col("member_id").alias("__m")).distinct()

    def of_members(df: DataFrame) -> DataFrame:
        return df.join(keys, df["member_id"].eqNullSafe(keys["__m"]), "left_semi")

    hospital = of_members(_landed_all(spark, landing, "hospital_claims"))
    primary = of_members(_landed_all(spark, landing, "primary_care"))
    secondary = _landed_all(spark, landing, "secondary_codes").join(
        hospital.select("claim_id").distinct(), "claim_id", "left_semi"
    )
    enrollees = spark.createDataFrame([], CLAIMS_SCHEMAS["enrollees"])
    events = visits.with_events(visits.assemble_visits(primary, hospital, secondary, enrollees))
    return episodes.episode_anchors(events)


def replace_member_anchors(
    spark: SparkSession, store_path: str, members: DataFrame, anchors: DataFrame, buckets: int
) -> None:
    """Replace the stored anchors of ``members`` by ``anchors``."""
    before = store.latest_snapshot(spark, store_path)
    if before:
        buckets = before.buckets
    touched = store.touched_buckets(members, "member_id", buckets)
    if before and not touched:
        return
    rows = anchors.select(*ANCHOR_COLUMNS)
    if before:
        keys = members.select(F.col("member_id").alias("__m")).distinct()
        current = store.read_buckets(spark, store_path, before, touched)
        rows = current.join(keys, current["member_id"].eqNullSafe(keys["__m"]), "left_anti").unionByName(rows)
    store.replace_buckets(spark, store_path, rows, "member_id", touched, before, buckets)


def stream_episode_anchors(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    max_files_per_batch: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Stream the four raw tables and keep the anchor table current.

    ``source_dir`` holds one landing location per raw table
    (``<table>.parquet``, a file or a folder of files).  Each table's
    stream has its own checkpoint under ``out_dir``; rerunning resumes
    after the last committed batch.  Returns the stored anchors.
    """
    landing = f"{out_dir}/landing"
    store_path = f"{out_dir}/anchors"
    for table in CLAIMS_TABLES:
        stream = stream_source(spark, table_path(source_dir, table), table, max_files_per_batch)

        def on_batch(batch: DataFrame, batch_id: int, table: str = table) -> None:
            session = batch.sparkSession
            _land(batch, landing, table, batch_id)
            if table == "enrollees":
                return
            members = touched_members(session, landing, table, batch)
            replace_member_anchors(session, store_path, members, member_anchors(session, landing, members), buckets)

        query = (
            stream.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{table}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if store.latest_snapshot(spark, store_path) is None:
        return spark.createDataFrame([], ANCHOR_SCHEMA)
    return store.read_store(spark, store_path)
