"""Merkle manifests and conversation repair against plain Python versions. All rows are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gravida.llm import conversations, manifests
from gravida.llm.conversations import block_repairs, chained, conversation_digests, repair_conversations


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Last node, and for each leaf the digests before and after it on the way up."""
    paths, above, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run, at = nodes[above[i] // 16 * 16 :][:16], above[i] % 16
            path.append(("".join(run[:at]), "".join(run[at + 1 :])))
            above[i] //= 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, digits):
    monkeypatch.setattr(manifests, "DIGITS", digits)  # Few digits: several rounds of blocks.
    monkeypatch.setattr(manifests, "BLOCK", 16**digits)
    sizes = {None: 3, "": 1, "a": 700, "é": 17, "z": 16, "Z": 257}
    rows = [(i if i else None, s, f"text {i} ü", 1) for s, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, digest int").repartition(7)
    df = df.withColumn("leaf", manifests.row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = manifests.prove(df).withColumn("f", manifests.folded(F.col("leaf"), F.col("path"))).collect()

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([sha(*map(value, r[:3])) for r in groups[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    expected = {(r[1], r[0]): (trees[s][0], trees[s][1][i] + upper[k]) for k, s in enumerate(order) for i, r in enumerate(groups[s])}
    assert len(got) == len(rows)
    for r in got:
        subroot, path = expected[r.source, r.doc_id]
        assert (r.subroot, r.root, r.f, r.digest) == (subroot, root, root, 1)
        assert [tuple(x) for x in r.path] == path


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    row = manifests.prove(one).collect()[0]
    assert (row.subroot, row.root, row.path) == ("x", "x", [])
    assert manifests.prove(one.limit(0)).collect() == []


def cheapest(codes: str) -> tuple[int, str]:
    """Least (cost, audit), one turn after the other."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    best = {"": (0, "")}
    for code in [*codes, None]:
        for _ in range(3):  # Insertions.
            for state, (cost, audit) in list(best.items()):
                new = "a" if state == "u" else "u"
                best[new] = min(best.get(new, (10**9, "")), (cost + 3, audit + "I"))
        if code is None:
            return min(best[s] for s in ("", "a") if s in best)
        after = {}

        def offer(state, cost, audit):
            after[state] = min(after.get(state, (10**9, "")), (cost, audit))

        for state, (cost, audit) in best.items():
            offer(state, cost + 4, audit + "D")
            if code in "1234":
                continue
            cost += 3 * code.isupper()
            if code.lower() in follows[state]:
                offer(code.lower(), cost, audit + "K")
            offer("a" if state == "u" else "u", cost + 3, audit + "R")
        best = after


@pytest.mark.parametrize("size", [1, 3, 64])
def test_repairs_are_the_cheapest(size):
    rng = random.Random(size)
    for n in [*range(1, 9)] * 40 + [70, 150]:
        codes = "".join(rng.choices("suaxUAX1234", weights=[1, 8, 8, 1, 2, 2, 1, 1, 1, 1, 1], k=n))
        cuts = range(0, n, size)
        blocks = [block_repairs(codes[i : i + size], i == 0, i + size >= n) for i in cuts]
        cost, way = chained(blocks)
        assert (cost, "".join(x for _, x in way)) == cheapest(codes), codes


def test_conversations_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 2)
    turns = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "user", "And"), (4, "assistant", " \n")],
        3: [(None, "tool", None), (5, None, "Yes.")],
        None: [(1, "assistant", "First."), (2, "user", "Second.")],
    }
    rows = [(c, t, r, x, 7) for c, of in turns.items() for t, r, x in of]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int").repartition(5)
    got = repair_conversations(df)
    report = {r.conv_id: tuple(r)[1:] for r in got.report.collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 3 - 1, 4 + 3 + 3 + 4, "KDRD"),
        3: (0, 1, 0, 0, 1, 4 + 4, "DD"),
        None: (0, 0, 0, 0, 0, 6, "IKKI"),
    }
    left = {}
    for r in sorted(got.turns.collect(), key=lambda r: r.place):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left == {
        1: ["system:Be brief.", "user:Hi?", "assistant:Hello."],
        2: ["user:Hi?", "assistant:And"],
        None: ["user:", "assistant:First.", "user:Second.", "assistant:"],
    }
    digests = {r.conv_id: r.sha256 for r in conversation_digests(got.turns).collect()}
    assert digests == {c: sha("\n".join(lines)) for c, lines in left.items()}
    assert repair_conversations(df.limit(0)).report.collect() == []
