"""Find near-duplicate vectors by search in a pruned neighbour graph.

Vectors of a label are cut into shards around pivots until each is small enough
for one task; most vectors go to their two nearest pivots, so shards overlap. In
each shard a vector keeps links to near neighbours that aren't already reached
better through another one (robust pruning), and the lists of all its shards
are united. Each vector then searches the graph of its shards: greedily from the
medoid, then on to all neighbours within the range. What is found is verified in
double precision.

A shard doesn't hand on its links, whose number grows with the square of a
group's size. It tells for each vector how many it found and the smallest vector
that they tie it to. A link that several shards can see counts in the first of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.components import connected_components
from gravida.llm.frames import read, small_side, stored

COSINE = 0.93
#: A task takes about this many vectors at most; larger shards are cut again around so many pivots.
SHARD, PIVOTS = 1500, 12
#: Pivots are less alike than this; a second pivot counts if it is at most so much less alike than the first.
APART, OVERLAP = 0.75, 0.2
#: What is still too large after so many cuts is dealt into blocks.
MOST_CUTS = 2
#: Neighbours considered and kept per vector, and how much nearer a detour must be to save a link.
CONSIDERED, KEPT, ALPHA = 48, 16, 1.2
#: The search goes on through neighbours this much below the range.
SLACK = 0.05
#: So many pairs of vectors are compared at once, which bounds memory.
PAIRS_AT_ONCE = 1 << 15

_SHARDED = "node long, shard long, vector array<double>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, one per row."""
    flat = column.combine_chunks().flatten().to_numpy()
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _apart(pivots: pa.ListScalar) -> np.ndarray:
    """Unit vectors of the pivots that aren't close to an earlier one."""
    kept: list[np.ndarray] = []
    for pivot in pivots.values:
        pivot = np.asarray(pivot.values) / np.linalg.norm(np.asarray(pivot.values))
        if all(pivot @ other < APART for other in kept):
            kept.append(pivot)
    return np.stack(kept)


def _to_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector with its new shards.

    These are the shard of the nearest pivot, and that of the second one unless it
    is clearly further. Vectors that are all close to one pivot are dealt into
    blocks, and every two blocks make a shard.
    """
    for batch in batches:
        pivots_of: dict[int, np.ndarray] = {}
        nodes, shards, kept = [], [], []
        columns = (batch[c].to_pylist() for c in ("node", "shard", "blocks"))
        for i, (node, shard, blocks) in enumerate(zip(*columns, strict=True)):
            if shard not in pivots_of:
                pivots_of[shard] = _apart(batch["pivots"][i])
            pivots = pivots_of[shard]
            if len(pivots) == 1:
                own = node % blocks
                found = [hash((shard, min(own, j), max(own, j))) for j in range(blocks)]
            else:
                vector = np.asarray(batch["vector"][i].values)
                near = pivots @ (vector / np.linalg.norm(vector))
                first, second = np.argsort(-near, kind="stable")[:2].tolist()
                found = [hash((shard, first))] + [hash((shard, second))] * bool(near[second] > near[first] - OVERLAP)
            nodes += [node] * len(found)
            shards += found
            kept += [i] * len(found)
        vectors = batch["vector"].take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(shards, pa.int64()), vectors], ["node", "shard", "vector"]
        )


def make_shards(vectors: DataFrame) -> DataFrame:
    """(node, shard, vector) with overlapping shards; `vectors` has a first shard per label."""
    done = []
    for depth in itertools.count():
        sizes = vectors.groupBy("shard").count()
        large = small_side(sizes.filter(F.col("count") > SHARD))
        if large.isEmpty():
            break
        done.append(vectors.join(large, "shard", "left_anti"))
        rest = vectors.join(large, "shard")
        # About three times as many draws as pivots; the same vector never counts twice in a shard.
        draw = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(1 << 40)) / float(1 << 40)
        drawn = rest.filter(draw * F.col("count") < 3 * PIVOTS)
        pivots = drawn.groupBy("shard").agg(F.slice(F.array_sort(F.collect_set("vector")), 1, PIVOTS if depth < MOST_CUTS else 1).alias("pivots"))
        vectors = rest.join(small_side(pivots, F.size("pivots")), "shard")
        vectors = vectors.select("node", "shard", "vector", F.ceil(3 * F.col("count") / SHARD).alias("blocks"), "pivots")
        vectors = stored(vectors.mapInArrow(_to_pivots, _SHARDED))
    for part in done:
        vectors = vectors.unionByName(part)
    return vectors


def _neighbours(table: pa.Table) -> pa.Table:
    """Neighbour lists of a shard after robust pruning."""
    nodes, unit = table["node"].to_numpy(), _matrix(table["vector"]).astype(np.float32)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    n = min(CONSIDERED, len(nodes) - 1)
    order = np.argpartition(-near, n - 1, axis=1)[:, :n] if n > 0 else np.zeros((len(nodes), 0), np.int64)
    lists = []
    for i, candidates in enumerate(order):
        candidates = candidates[np.argsort(-near[i, candidates], kind="stable")]
        kept = []
        while len(candidates) and len(kept) < KEPT:
            best, candidates = candidates[0], candidates[1:]
            kept.append(best)
            candidates = candidates[ALPHA * (1 - near[best, candidates]) > 1 - near[i, candidates]]
        lists.append(nodes[kept])
    return pa.table({"node": nodes, "neighbours": pa.array(lists, pa.list_(pa.int64()))})


def _seen_before(table: pa.Table) -> np.ndarray:
    """The shards before this one that each vector is in too, as bits."""
    lists = table["shards"].combine_chunks()
    owner, shards = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    earlier = shards < table["shard"][0].as_py()
    names, number = np.unique(shards[earlier], return_inverse=True)
    held = np.zeros((len(lists), len(names)), dtype=bool)
    held[owner[earlier], number] = True
    return np.packbits(held, axis=1)


def _smallest_tied(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n vectors the smallest one that the links a-b reach."""
    least, before = np.arange(n), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[a], least[b])
        np.minimum.at(least, a, both)
        np.minimum.at(least, b, both)
        least = least[least]
    return least


def _search(table: pa.Table) -> pa.Table:
    """What walks through a shard's graph find within the range of each vector.

    linked counts the rows that hold the vectors found, without links that an
    earlier shard sees; tied is the smallest vector reached by all links here.
    """
    table = table.sort_by("node")
    nodes, unit = table["node"].to_numpy(), _matrix(table["vector"])
    n = len(nodes)
    lists = table["neighbours"].combine_chunks()
    owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
    target = lists.flatten().to_numpy()
    place = np.minimum(np.searchsorted(nodes, target), n - 1)
    here = nodes[place] == target
    # Links count in both directions.
    edges = np.unique(np.concatenate((owner[here] * n + place[here], place[here] * n + owner[here])))
    owner, place = np.divmod(edges, n)
    first = np.searchsorted(owner, np.arange(n + 1))

    def onward(asking: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(asking, neighbour) for all neighbours of the vectors `at`."""
        many = first[at + 1] - first[at]
        offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(asking, many), place[np.repeat(first[at], many) + offset]

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(a), PAIRS_AT_ONCE)]
        return np.concatenate([np.zeros(0), *[np.einsum("ij,ij->i", unit[a[p]], unit[b[p]]) for p in parts]])

    medoid = int(np.argmax(unit @ unit.sum(axis=0)))
    at, best = np.full(n, medoid), unit @ unit[medoid]
    moving = np.arange(n)
    while len(moving):
        asking, to = onward(moving, at[moving])
        near = alike(asking, to)
        order = np.lexsort((near, asking))
        last = order[np.concatenate((asking[order][1:] != asking[order][:-1], [True]))] if len(order) else order
        better = last[near[last] > best[asking[last]] + 1e-12]
        moving = asking[better]
        at[moving], best[moving] = to[better], near[better]

    # A vector of the graph is also its own way into its neighbourhood.
    seen = np.unique(np.concatenate((np.arange(n) * n + at, np.arange(n) * (n + 1))))
    front = seen
    found = []
    while len(front):
        asking, to = np.divmod(front, n)
        near = alike(asking, to)
        hit = (near >= COSINE) & (asking != to)
        found.append(np.minimum(asking, to)[hit] * n + np.maximum(asking, to)[hit])
        inside = near >= COSINE - SLACK
        asking, to = onward(asking[inside], to[inside])
        front = np.setdiff1d(np.unique(asking * n + to), seen, assume_unique=True)
        seen = np.union1d(seen, front)
    a, b = np.divmod(np.unique(np.concatenate(found)), n)

    before, rows = _seen_before(table), table["n"].to_numpy()
    first_here = np.ones(len(a), dtype=bool)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        first_here[part] = ~(before[a[part]] & before[b[part]]).any(axis=1)
    linked = np.zeros(n, dtype=np.int64)
    np.add.at(linked, a[first_here], rows[b[first_here]])
    np.add.at(linked, b[first_here], rows[a[first_here]])
    return pa.table({"node": nodes, "linked": linked, "tied": nodes[_smallest_tied(n, a, b)]})


def link_similar_vectors(
    vectors: DataFrame, vector: str = "embedding", identity: str = "vec_id", label: str = "label"
) -> DataFrame:
    """(identity, n_links, component) per row: links to other rows, and the smallest id they reach.

    Only vectors with the same label are linked. A null label, and a vector
    that is null, empty, zero or holds null or non-finite values, links with
    nothing. Equal vectors are searched for once and linked with each other.
    Vectors of another length than most of their label's are a label of their own.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(identity).alias("id"), F.col(label).alias("label"), values.alias("vector"))
    rows = rows.withColumn("same", F.when(F.col("label").isNotNull() & usable, F.struct("label", "vector")))
    members = stored(rows.select("id", F.xxhash64("same.label", "same.vector").alias("node"), F.col("same").isNotNull().alias("usable")))
    classes = rows.filter(F.col("same").isNotNull()).groupBy("same").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    classes = stored(classes.select(F.xxhash64("same.label", "same.vector").alias("node"), "least", "n", "same.label", "same.vector"))

    shards = stored(make_shards(classes.select("node", F.xxhash64("label", F.size("vector")).alias("shard"), "vector")))
    lists = shards.groupBy("shard").applyInArrow(_neighbours, "node long, neighbours array<long>")
    lists = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    own = shards.groupBy("node").agg(F.collect_list("shard").alias("shards"))
    sizes = classes.select("node", "n", "least")
    graph = shards.join(lists.join(own, "node").join(sizes.drop("least"), "node"), "node")
    found = stored(graph.groupBy("shard").applyInArrow(_search, "node long, linked long, tied long"))

    others = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    names = reached.join(sizes, "node").groupBy("component").agg(F.min("least").alias("name"))
    reached = reached.join(names, "component").select("node", "name")
    told = sizes.join(others, "node", "left").join(reached, "node", "left").select(
        "node",
        (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("name", "least").alias("component"),
    )
    key = F.when(F.col("usable"), F.col("node"))
    return members.withColumn("node", key).join(small_side(told), "node", "left").select(
        F.col("id").alias(identity),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component"),
    )


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and whether it stands for its group."""
    found = link_similar_vectors(read(spark, sf_dir, "embeddings"))
    return found.select(
        "vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept")
    )
