"""Latest-version merges and the streaming claim ingest.

Claim rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gravida.sources import store as stores
from gravida.sources.claims import CLAIMS_SCHEMAS
from gravida.sources.store import merge_latest, read_store
from gravida.streaming.claims_stream import ingest_claims

T = dt.datetime


def _claims(spark, rows):
    schema = CLAIMS_SCHEMAS["hospital_claims"]
    full = []
    for claim_id, loaded, amount in rows:
        full.append((claim_id, f"V{claim_id}", 1, dt.date(2020, 1, 1), None, 31, "outpatient", "1", "home",
                     amount, "O80", "O80", loaded))
    return spark.createDataFrame(full, schema)


def _state(df):
    return sorted((r.claim_id, r.claim_amount) for r in df.collect())


def test_merge_keeps_newest_and_is_idempotent(spark, scratch):
    store = f"{scratch}/claims"
    first = _claims(spark, [(1, T(2020, 1, 5), 100), (2, T(2020, 1, 5), 200), (2, T(2020, 1, 5), 200)])
    assert _state(merge_latest(spark, store, first, "claim_id", buckets=4)) == [(1, 100), (2, 200)]
    second = _claims(spark, [(1, T(2020, 3, 1), 150), (3, T(2020, 3, 1), 300)])
    assert _state(merge_latest(spark, store, second, "claim_id", buckets=4)) == [(1, 150), (2, 200), (3, 300)]
    # the same load again changes nothing
    assert _state(merge_latest(spark, store, second, "claim_id", buckets=4)) == [(1, 150), (2, 200), (3, 300)]
    # an older version arriving late does not replace a newer one
    late = _claims(spark, [(1, T(2019, 12, 1), 90)])
    assert _state(merge_latest(spark, store, late, "claim_id", buckets=4)) == [(1, 150), (2, 200), (3, 300)]


@pytest.mark.parametrize("stop_at", ["publish", "rename"])
def test_stopped_merge_loses_nothing(spark, scratch, monkeypatch, stop_at):
    store = f"{scratch}/claims"
    merge_latest(spark, store, _claims(spark, [(i, T(2020, 1, 5), i) for i in range(20)]), "claim_id", buckets=4)
    load = _claims(spark, [(3, T(2020, 3, 1), 333), (50, T(2020, 3, 1), 50)])

    def stop(session, path, snapshot):
        if stop_at == "rename":  # the draft of the snapshot is there, but not in its place
            fs, draft = stores._open(session, f"{path}/snapshots/half.draft")
            fs.create(draft, False).close()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(stores, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_latest(spark, store, load, "claim_id")
    assert _state(read_store(spark, store)) == [(i, i) for i in range(20)]
    assert len(stores.replaced_folders(spark, store)) == 1
    expected = [(i, 333 if i == 3 else i) for i in range(20)] + [(50, 50)]
    assert _state(merge_latest(spark, store, load, "claim_id")) == expected


def test_bucket_count_of_the_first_write_stays(spark, scratch):
    store = f"{scratch}/claims"
    merge_latest(spark, store, _claims(spark, [(i, T(2020, 1, 5), i) for i in range(20)]), "claim_id", buckets=4)
    again = merge_latest(spark, store, _claims(spark, [(7, T(2020, 2, 1), 77)]), "claim_id", buckets=16)
    assert _state(again) == [(i, 77 if i == 7 else i) for i in range(20)]


def test_waiting_files_make_one_batch(spark, scratch):
    for i in range(5):
        _claims(spark, [(i, T(2020, 1, 5), i)]).coalesce(1).write.parquet(f"{scratch}/landing/load{i}")
    got = ingest_claims(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt", buckets=2)
    assert _state(got) == [(i, i) for i in range(5)]
    assert stores.latest_snapshot(spark, f"{scratch}/store").number == 0


def test_stream_ingest_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    _claims(spark, [(1, T(2020, 1, 5), 100), (2, T(2020, 1, 5), 200)]).coalesce(1).write.parquet(f"{landing}/load1")
    _claims(spark, [(1, T(2020, 6, 1), 120)]).coalesce(1).write.parquet(f"{landing}/load2")
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    src = f"{landing}/*"
    first = _state(ingest_claims(spark, src, store, ckpt, buckets=4))
    assert first == [(1, 120), (2, 200)]
    # a restart with the same checkpoint reads nothing new and keeps the table
    assert _state(ingest_claims(spark, src, store, ckpt, buckets=4)) == first
    # a version loaded later arrives in a new file and replaces the stored one
    _claims(spark, [(2, T(2021, 2, 1), 250)]).coalesce(1).write.parquet(f"{landing}/load3")
    assert _state(ingest_claims(spark, src, store, ckpt, buckets=4)) == [(1, 120), (2, 250)]
    assert read_store(spark, store).where(F.col("claim_id") == 2).count() == 1


def test_streamed_anchors_follow_late_events(spark, scratch):
    from gravida.operators import episodes, visits
    from gravida.streaming.episodes_stream import stream_episode_anchors

    src = f"{scratch}/src"
    pc = CLAIMS_SCHEMAS["primary_care"]

    def visit(no, member, day, dx):
        return (no, member, day, "clinic", 31, "none", dx, T(2020, 12, 31))

    first = [visit("p1", 1, dt.date(2020, 1, 1), "O80"), visit("p2", 1, dt.date(2020, 8, 1), "O80"),
             visit("p3", 2, dt.date(2020, 3, 1), "O03")]
    late = [visit("p4", 1, dt.date(2020, 4, 15), "O03"),  # bridges member 1's two deliveries: one episode
            visit("p5", 2, dt.date(2021, 1, 1), "O82")]  # a second episode for member 2
    spark.createDataFrame(first, pc).coalesce(1).write.parquet(f"{src}/primary_care.parquet/part1")
    for t in ("hospital_claims", "secondary_codes", "enrollees"):
        spark.createDataFrame([], CLAIMS_SCHEMAS[t]).write.parquet(f"{src}/{t}.parquet/part1")
    out = f"{scratch}/out"

    def anchors():
        return sorted(tuple(r) for r in stream_episode_anchors(spark, src, out).collect())

    assert anchors() == [
        (1, 1, dt.date(2020, 1, 1), dt.date(2019, 3, 27), "delivery"),
        (1, 2, dt.date(2020, 8, 1), dt.date(2019, 10, 26), "delivery"),
        (2, 1, dt.date(2020, 3, 1), dt.date(2019, 10, 13), "abortion"),
    ]
    spark.createDataFrame(late, pc).coalesce(1).write.parquet(f"{src}/primary_care.parquet/part2")
    got = anchors()
    assert got == [
        (1, 1, dt.date(2020, 1, 1), dt.date(2019, 3, 27), "delivery"),
        (2, 1, dt.date(2020, 3, 1), dt.date(2019, 10, 13), "abortion"),
        (2, 2, dt.date(2021, 1, 1), dt.date(2020, 3, 27), "delivery"),
    ]
    everything = spark.read.schema(pc).parquet(f"{src}/primary_care.parquet/*")
    empty = {t: spark.createDataFrame([], CLAIMS_SCHEMAS[t]) for t in ("hospital_claims", "secondary_codes", "enrollees")}
    batch = episodes.episode_anchors(
        visits.with_events(visits.assemble_visits(everything, empty["hospital_claims"], empty["secondary_codes"], empty["enrollees"]))
    )
    assert got == sorted(tuple(r) for r in batch.collect())
