"""Archives and vector search on small rows. All pages and vectors are made up for the tests."""

import io

import numpy as np
import pytest

from gravida.llm import archives, components, similar_vectors


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>é</p>", "same", "same", None, "", "x" * 3_000_000, "same"] + [f"<html>page {i} of the site</html>" for i in range(300)]
    rows = [(i, f"http://example.org/a b/{i}", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    listed = archives.write_archives(pages, scratch)
    got = {r.page: r for r in archives.read_archives(listed, scratch).collect()}
    assert len(got) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        response = max(k for k, _, other in rows if (other or "") == (text or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), archives.digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == response else ("revisit", response))
        assert got[i].payload == ((text or "") if i == response else None)
    assert archives.read_archives(archives.write_archives(pages.limit(0), scratch), scratch).count() == 0


def test_damaged_records_are_refused():
    data = archives.record(1, "http://example.org", b"text", None, False, "2024-01-01T00:00:00Z")
    assert archives.parse(data)["payload"] == "text"
    for broken in (data[:-1], data.replace(b"text", b"tent"), b"junk" + data, data + b"x"):
        with pytest.raises(archives.ArchiveError):
            archives.parse(broken)
    with pytest.raises(archives.ArchiveError):
        list(archives.frames(io.BytesIO(b"12345678")))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert {r.node: r.component for r in got} == want
    assert len(got) == len(want)


def test_similar_vectors_are_found_in_small_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(120):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.12 * (k % 4)).tolist() for k in range(1 + group % 6)]
    tight = rng.normal(size=16)
    rows += [(tight + rng.normal(size=16) * 0.05).tolist() for _ in range(120)]
    labelled = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    labelled += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(1100, rows[0], None), (1101, rows[0], None)]
    monkeypatch.setattr(similar_vectors, "SHARD", 60)
    vectors = spark.createDataFrame(labelled, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in similar_vectors.link_similar_vectors(vectors).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    alike = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    want = alike.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component == i for i in got if i >= 1000)
