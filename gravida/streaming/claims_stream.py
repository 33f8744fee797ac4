"""Structured Streaming ingest of claim loads into the latest-version table.

Claim versions arrive as Parquet files in a landing folder, in any order and
some months late.  Each micro-batch is merged into the stored table by
claim_id (newer ``loaded_at`` wins, see :mod:`gravida.sources.store`).  The
stream's checkpoint records which files were consumed; because the merge is
idempotent, a batch replayed after a failure or a restart leaves the same
table, and late versions are never dropped: whenever one arrives it replaces
the stored version if it is newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gravida.sources.claims import CLAIMS_SCHEMAS
from gravida.sources.store import merge_latest, read_store


def stream_source(spark: SparkSession, path: str, table: str, max_files: int | None):
    reader = spark.readStream.schema(CLAIMS_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        # A single file: watch its folder, restricted to that file name.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    # A folder: every file below it, at any depth, is one load.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def ingest_claims(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_batch: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Read hospital claim loads as a stream and upsert them into ``store_path``.

    Runs with ``availableNow``: every file present is consumed, then the
    query stops; run it again (or on a schedule) for new files.  A batch
    rewrites every bucket it touches, so by default all waiting files make
    one batch; ``max_files_per_batch`` splits them.  Returns the stored table.
    """
    stream = stream_source(spark, landing_path, "hospital_claims", max_files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, store_path, batch, "claim_id", "loaded_at", buckets)

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_store(spark, store_path)
