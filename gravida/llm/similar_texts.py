"""Join texts whose word shingles have a Jaccard similarity of at least 0.75.

Two such texts share at least three quarters of the shingles of either. In any
order of all shingles, the first quarter of each then has one in common, so texts
are grouped by these alone. The order puts shingles of many texts last: what is
common to many keeps out of the groups, unless texts hold little else.

The number of shingles that only one of two texts has is a metric. Each group's
pivot is compared with all of the group. Texts close to it are settled, and its
region is so wide that, by the triangle inequality, it holds all texts that settled
ones are linked to. Texts farther away choose a new pivot among themselves; what is
left of a group after a few pivots is a region too.
Links to pivots already tie most of a region together; what hangs on its largest
part needs no further comparison. The other texts of the region are compared with
all of it, in blocks of bounded size: first each only names the texts nearest to it,
which ties most near copies together, then all that the links still leave apart.

Texts stand in for each other by sketches: the places that their shingles take in a
bit map. Where two maps differ, the texts do, so the differing bits are a metric too,
and never more than the differing shingles. Only pairs that the sketches can't tell
apart are compared shingle by shingle, each text with its nearest pivot first, then
what could still tie texts together that aren't yet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.components import connected_components
from gravida.llm.frames import read, small_side, stored, written
from gravida.llm.shingles import mix, shingle_sets

WIDTH = 5
#: Links have 100 * shared >= 75 * united shingles.
PERCENT = 75
#: Texts are settled if so many bits differ from a pivot's, for each of their shingles. Linked texts differ in at most
#: a seventh of both's shingles and a third in size, so 4/3 of this and 1/3 more bound what they are linked to.
SETTLED, REGION = 0.4, 0.4 * 4 / 3 + 1 / 3
#: A group chooses up to this many pivots, one after the other.
PIVOTS = 2
#: Bits of a sketch for each shingle, at least; the number is rounded up to a power of two.
SKETCH_BITS, LEAST_BITS = 4, 4096
#: Shingles are counted by this many bits of their hash.
COUNT_BITS = 16
#: Shingles of several texts are marked in a bit map with this many bits for each, and so many at most.
MARK_BITS, MOST_MARKS = 16, 1 << 27
#: Groups are named by the last 48 bits of their shingle's hash.
NAME = np.uint64((1 << 48) - 1)
#: Texts of a region are compared in blocks of about this many.
BLOCK = 1024

def _set_hash(shingles: np.ndarray) -> int:
    total = mix(np.array([np.sum(mix(shingles ^ np.uint64(WIDTH))) + np.uint64(len(shingles))], dtype=np.uint64))
    return int(total.view(np.int64)[0])


def shingle_sizes(docs: DataFrame) -> DataFrame:
    """(id, text_hash, n_shingles, set_hash) for each (id, text); set_hash is null without shingles."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_hash(s) if len(s) else None) for _, s in shingle_sets(batch["text"], WIDTH)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array([n for n, _ in found], pa.int64()), pa.array([h for _, h in found], pa.int64())],
                ["id", "text_hash", "n_shingles", "set_hash"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sizes, f"id {kind}, text_hash long, n_shingles long, set_hash long"
    )


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have the shingles of each hash prefix, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            found = [_places(s) for _, s in shingle_sets(batch["text"], WIDTH)]
            if found:
                np.add.at(total, np.concatenate(found), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["place", "n"])

    rows = texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << COUNT_BITS, dtype=np.int32)
    total[rows["place"].to_numpy(dtype=np.int64)] = np.minimum(rows["n"].to_numpy(dtype=np.int64), np.iinfo(np.int32).max)
    return total


def _rare_shingles(texts: DataFrame, counts: np.ndarray, marks: np.ndarray | None = None) -> DataFrame:
    """(shingle, text): of each text, so many of its rarest shingles that linked texts have one in common.

    With `marks`, only those of them that are marked.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch["text"], WIDTH) if len(s)]
            sizes = [len(s) + 1 - (PERCENT * len(s) + 99) // 100 for s in sets]
            # Shingles are sorted, so a stable sort by count orders all texts' shingles alike.
            first = [s[np.argsort(counts[_places(s)], kind="stable")[:n]] for s, n in zip(sets, sizes, strict=True)]
            found = (np.concatenate([*first, np.zeros(0, np.uint64)]) & NAME).view(np.int64)
            own = np.repeat(np.array([_set_hash(s) for s in sets], dtype=np.int64), np.array(sizes, dtype=np.int64))
            if marks is not None:
                place = found & (64 * len(marks) - 1)
                marked = (marks[place >> 6] >> (place & 63)) & 1 == 1
                found, own = found[marked], own[marked]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(own)], ["shingle", "text"])

    return texts.select("text").mapInArrow(rare, "shingle long, text long")


def _marks(rows: DataFrame) -> np.ndarray:
    """A bit map that marks the shingles which several of the rows have, and few others."""
    several = stored(rows.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").select("shingle"))
    bits = min(max(1 << (MARK_BITS * several.count()).bit_length(), 1 << 16), MOST_MARKS)
    word = F.shiftright(F.col("shingle").bitwiseAND(F.lit(bits - 1)), 6).alias("word")
    words = several.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(shingle & 63 as int)))").alias("marks")).toPandas()
    marks = np.zeros(bits // 64, dtype=np.int64)
    marks[words["word"].to_numpy(dtype=np.int64)] = words["marks"].to_numpy(dtype=np.int64)
    return marks


def _meet_pivots(rows: DataFrame) -> DataFrame:
    """(a, b, shingles): each text a with each pivot b of its groups, and the shingles of these groups."""
    # Groups choose their pivots by eight different orders of the texts.
    salt = F.xxhash64(F.col("shingle").bitwiseAND(F.lit(7)))
    pivots = rows.groupBy("shingle").agg(F.min(F.col("text").bitwiseXOR(salt)).alias("b")).withColumn("b", F.col("b").bitwiseXOR(salt))
    met = rows.join(pivots, "shingle").filter(F.col("text") != F.col("b"))
    return stored(met.groupBy(F.col("text").alias("a"), "b").agg(F.collect_set("shingle").alias("shingles")))


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, s in shingle_sets(batch["text"], WIDTH)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"]
        )


def _bits(n: int) -> int:
    """Bits in the sketch of a text with n shingles."""
    return max(LEAST_BITS, 1 << (SKETCH_BITS * n - 1).bit_length())


def _sketch(shingles: np.ndarray) -> np.ndarray:
    marks = np.zeros(_bits(len(shingles)), dtype=bool)
    marks[(shingles & np.uint64(len(marks) - 1)).astype(np.int64)] = True
    return np.packbits(marks).view(np.uint64)


def _packed(sketch: np.ndarray) -> bytes:
    """Most bits are 0, so a Huffman code saves about a third."""
    packer = zlib.compressobj(wbits=-15, strategy=zlib.Z_HUFFMAN_ONLY)
    return packer.compress(sketch.tobytes()) + packer.flush()


def _unpacked(sketch: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sketch.as_buffer(), wbits=-15), np.uint64)


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches as they would be with fewer bits."""
    while sketches.shape[-1] > width:
        half = sketches.shape[-1] // 2
        sketches = sketches[..., :half] | sketches[..., half:]
    return sketches


def _differing(x: np.ndarray, y: np.ndarray, most: int | None = None) -> np.ndarray:
    """At least so many shingles are in one of the two texts only, told by up to `most` words of their sketches."""
    width = min(x.shape[-1], y.shape[-1], most or x.shape[-1])
    return np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum(axis=-1, dtype=np.int64)


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, s in shingle_sets(batch["text"], WIDTH) if len(s)]
        columns = [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([_packed(_sketch(s)) for s in sets], pa.binary())], ["node", "n", "sketch"])


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a text and a pivot: differing bits, and whether the text is settled and in the region."""
    for batch in batches:
        differing, coarse = [], []
        n = batch["n_a"].to_numpy()
        for size, x, y in zip(n.tolist(), batch["x"], batch["y"], strict=True):
            x, y = _unpacked(x), _unpacked(y)
            differing.append(int(_differing(x, y)))
            # Texts linked to this one may be smaller, and so may be their sketches.
            coarse.append(int(_differing(x, y, _bits((PERCENT * size + 99) // 100) // 64)))
        columns = [batch["a"], batch["b"], batch["shingles"], pa.array(differing, pa.int64())]
        columns += [pa.array(np.array(differing) <= SETTLED * n), pa.array(np.array(coarse) <= REGION * n)]
        columns.append(pa.array(7 * np.array(differing) <= n + batch["n_b"].to_numpy()))
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "shingles", "differing", "settled", "near", "possible"])


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked ones among pairs with all their shingles."""
    for batch in batches:
        linked = []
        for x, y in zip(batch["x"], batch["y"], strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate((x, y)), kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            linked.append(100 * shared >= PERCENT * (len(both) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _compare_block(table: pa.Table, nearest: bool) -> pa.Table:
    """Pairs of an asking text of a block and another in it that may be linked, by their sketches.

    With `nearest`, an asking text gets one such partner among those with sketches of the same size, and `more` tells
    whether there are others.
    """
    nodes, sizes, parts = table["node"].to_numpy(), table["n"].to_numpy(), table["part"].to_numpy()
    asks = table["asks"].to_numpy(zero_copy_only=False)
    sketches = [_unpacked(x) for x in table["sketch"]]
    widths = np.array([len(x) for x in sketches])
    found = [np.zeros((3, 0), np.int64)]
    for width in np.unique(widths):
        # Linked texts differ by a third in size at most, so their sketches by one doubling.
        same, double = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        for asking, others in ((same[asks[same]], same), (same[asks[same]], double), (double[asks[double]], same)):
            if not len(asking) or not len(others):
                continue
            theirs = _folded(np.stack([sketches[j] for j in others]), width)
            for i in asking:
                differing = _differing(sketches[i], theirs)
                possible = np.flatnonzero((7 * differing <= sizes[i] + sizes[others]) & (parts[others] != parts[i]))
                more = nearest and len(possible) > 1
                if more:
                    possible = possible[[np.argmin(differing[possible])]]
                near = others[possible]
                found.append(np.stack((np.full(len(near), nodes[i]), nodes[near], np.full(len(near), int(more)))))
    a, b, more = np.concatenate(found, axis=1)
    region = np.full(len(a), table["region"][0].as_py(), dtype=np.int64)
    return pa.table({"a": a, "b": b, "region": region, "more": more == 1})


def _compare_in_blocks(placed: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Possible links (a, b, region, more) between the asking nodes of each region and all of it.

    placed has (node, part, region, asks), and in `asking` and `texts` how many nodes of the region ask and are there.
    """
    there = sketches.join(small_side(placed.select("node").distinct()), "node", "left_semi")
    asking, blocks = F.ceil(F.col("asking") / BLOCK), F.ceil(F.col("texts") / BLOCK)
    own = F.xxhash64("node", F.lit(2))
    whole = placed.filter(blocks == 1).select("node", "part", "region", F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"), "asks")
    placed = placed.filter(blocks > 1)
    asked = placed.filter("asks").select(
        "node", "part", "region", F.pmod(own, asking).alias("i"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("j"), F.lit(True).alias("asks")
    )
    others = placed.select(
        "node", "part", "region", F.explode(F.sequence(F.lit(0), asking - 1)).alias("i"), F.pmod(own, blocks).alias("j"), F.lit(False).alias("asks")
    )
    rows = whole.unionByName(asked).unionByName(others).join(there, "node")
    return rows.groupBy("region", "i", "j").applyInArrow(lambda table: _compare_block(table, nearest), "a long, b long, region long, more boolean")


def _different(regions: DataFrame) -> DataFrame:
    """(region, texts) of the regions (region, node) with several texts, one of those with the same texts."""
    held = regions.groupBy("region").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("held"))
    return held.filter("texts > 1").groupBy("texts", "held").agg(F.min("region").alias("region")).drop("held")


def _links_in_regions(regions: DataFrame, links: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Possible links between texts of the same region (node, region) that the links so far don't tie together."""
    parts = connected_components(links).withColumnRenamed("component", "part")
    placed = stored(regions.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")))
    by_part = placed.groupBy("region", "part").agg(F.count("*").alias("n"))
    by_region = by_part.groupBy("region").agg(
        F.sum("n").alias("texts"), F.max("n").alias("most"), F.max_by("part", F.struct("n", "part")).alias("main")
    )
    # Two texts of a region have been compared already: one is the other's pivot.
    open_regions = by_region.filter((F.col("most") < F.col("texts")) & (F.col("texts") > 2))
    placed = placed.join(small_side(open_regions), "region")
    placed = placed.withColumn("asks", F.col("part") != F.col("main")).withColumn("asking", F.col("texts") - F.col("most"))
    return _compare_in_blocks(placed, sketches, nearest)


class Comparer:
    """Compares texts (id, text) by their sketches first; `first` has the row to read for each set_hash."""

    def __init__(self, texts: DataFrame, first: DataFrame):
        self.texts, self.first = texts, first
        kinds = "node long, n long, sketch binary"
        self.sketches = written(texts.select("text").mapInArrow(_sketch_rows, kinds))

    def with_pivots(self, met: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The pairs with pivots, told by sketches, and (shingle, text) of the texts that need another pivot."""
        x, y = (self.sketches.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(v)) for k, v in (("a", "x"), ("b", "y")))
        kinds = "a long, b long, shingles array<long>, differing long, settled boolean, near boolean, possible boolean"
        y = y.join(small_side(met.select("b").distinct()), "b", "left_semi")
        told = stored(met.join(x, "a").join(y, "b").mapInArrow(_compare_sketches, kinds))
        rest = stored(told.filter("not settled").select(F.explode("shingles").alias("shingle"), F.col("a").alias("text")))
        return told.drop("shingles"), rest

    def links(self, pairs: DataFrame) -> DataFrame:
        """The links among pairs (a, b), by all their shingles."""
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("set_hash")).distinct()
        wanted = self.first.join(nodes, "set_hash").select(F.col("first.id").alias("i"), F.col("first.text_hash").alias("h"))
        chosen = self.texts.join(small_side(wanted), F.col("id").eqNullSafe(F.col("i")) & (F.xxhash64("text") == F.col("h")), "left_semi")
        sets = chosen.select("text").mapInArrow(_set_rows, "node long, shingles binary")
        sides = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        sides = sides.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        return stored(sides.mapInArrow(_compare_pairs, "a long, b long"))

    def more_links(self, pairs: DataFrame, links: DataFrame) -> DataFrame:
        """links, and those among pairs (a, b) whose texts they don't tie together."""
        parts = stored(connected_components(links))
        for end in ("a", "b"):
            part = parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}"))
            pairs = pairs.join(part, end, "left").withColumn(f"part_{end}", F.coalesce(f"part_{end}", end))
        return stored(links.union(self.links(pairs.filter("part_a <> part_b").select("a", "b"))))


def join_similar_texts(docs: DataFrame, text: str = "text", identity: str = "doc_id") -> DataFrame:
    """(identity, text_hash, n_shingles, component) per row of docs.

    component is the smallest id that links reach, the row's own included. Rows
    with equal shingles are linked; null and empty texts have no shingles and
    stay alone. text_hash tells rows apart that repeat an id.
    """
    docs = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    members = stored(shingle_sizes(docs))
    classes = members.filter(F.col("set_hash").isNotNull()).groupBy("set_hash")
    first = classes.agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("n"))
    copies = members.join(first.filter(F.col("n") > 1), "set_hash").filter(~F.struct("id", "text_hash").eqNullSafe(F.col("first")))
    dropped = members.filter(F.col("set_hash").isNull()).select("id", "text_hash").union(copies.select("id", "text_hash"))
    dropped = small_side(dropped.select(F.col("id").alias("i"), F.col("text_hash").alias("h")).distinct())
    same = F.col("id").eqNullSafe(F.col("i")) & (F.xxhash64("text") == F.col("h"))
    texts = docs.join(dropped, same, "left_anti")
    again = members.groupBy(F.col("id").alias("i"), F.col("text_hash").alias("h")).agg(F.count("*").alias("n")).filter("n > 1")
    again = small_side(again.drop("n"))
    if not again.isEmpty():
        once = texts.join(again, same, "left_semi").dropDuplicates()
        texts = stored(texts.join(again, same, "left_anti").union(once))

    comparer = Comparer(texts, first)
    counts = _shingle_counts(texts)
    # Most rare shingles are in one text only. They are counted and not shuffled again.
    several = written(_rare_shingles(texts, counts, _marks(_rare_shingles(texts, counts))))
    told, rest = comparer.with_pivots(_meet_pivots(several))
    for _ in range(PIVOTS - 1):
        met = _meet_pivots(rest)
        if met.isEmpty():
            break
        more, rest = comparer.with_pivots(met)
        told = told.union(more)
    possible = told.filter("possible").select("a", "b", "differing")
    nearest = possible.groupBy("a").agg(F.min(F.struct("differing", "b"))["b"].alias("b"))
    links = comparer.more_links(possible.select("a", "b"), comparer.links(nearest))
    regions = told.filter("near").select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("region"))
    regions = stored(regions.union(rest.select("text", "shingle")).distinct())
    regions = stored(regions.join(_different(regions).select("region"), "region"))
    for nearest in (True, False):
        found = stored(_links_in_regions(regions, links, comparer.sketches, nearest))
        links = stored(links.union(comparer.links(found.select("a", "b"))))
        if nearest:
            # Where no text has a second possible partner, all of them have been compared.
            regions = regions.join(small_side(found.filter("more").select("region").distinct()), "region", "left_semi")

    tied = connected_components(links).select(F.col("node").alias("set_hash"), "component")
    tied = first.select("set_hash", F.col("first.id").alias("least")).join(tied, "set_hash")
    names = tied.groupBy("component").agg(F.min("least").alias("name"))
    tied = small_side(tied.join(names, "component").select("set_hash", "name"))
    alone = first.filter(F.col("n") > 1).select("set_hash", F.col("first.id").alias("copy_of"))
    return (
        members.join(small_side(alone), "set_hash", "left")
        .join(tied, "set_hash", "left")
        .select(
            F.col("id").alias(identity),
            "text_hash",
            "n_shingles",
            F.coalesce("name", "copy_of", "id").alias("component"),
        )
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    joined = join_similar_texts(read(spark, sf_dir, "documents"))
    return joined.select("doc_id", "n_shingles", F.col("component").alias("component_id"))
