"""A Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it is among them.

The rows of each group, in order, are the leaves of a tree; every 16 neighbours
become one node, whose digest covers theirs, until one is left. The groups'
last nodes are the leaves of one more such tree. Whoever holds the root can
check a single row with its proof: the digests beside it on the way up.

A row's rank, written in digits of base 16, is its way down the tree. The digit
columns are grouped away from the last one on, and each grouping nests the
structs of the one before. That goes on for three digits, so that a nested
block holds at most 4,096 rows; the blocks then are the nodes of the next
round. Proofs come from taking the nested structs apart again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.frames import written
from gravida.llm.ranks import ranked

FANOUT = 16
#: Digits of the rank that one block nests.
DIGITS = 3
BLOCK = FANOUT**DIGITS

PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256, as lower-case hex, of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and the value; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside it on the way up."""
    return F.aggregate(path, leaf, lambda below, x: digest(x["before"], below, x["after"]))


def siblings(path: Column) -> Column:
    """Digest of all digests of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, block, n, digest, kids) of the nodes (tree, rank, n, digest, item).

    n is the number of the tree's nodes. A tree of one node needs no digest of
    digests, so a level only counts where more than one node is left.
    """
    digits = [f"digit{k}" for k in range(DIGITS)]
    block = F.floor(F.col("rank") / BLOCK)
    rows = nodes.select(
        "tree", "n", block.alias("block"), "digest", F.col("item").alias("kids"),
        *[(F.floor(F.col("rank") / FANOUT**k) % FANOUT).cast("int").alias(d) for k, d in enumerate(digits)],
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        kid = F.struct(F.col(digit).alias("digit"), "digest", "kids")
        rows = rows.groupBy("tree", "n", "block", *digits[level + 1 :]).agg(F.array_sort(F.collect_list(kid)).alias("kids"))
        several = F.col("n") > FANOUT**level
        rows = rows.withColumn("digest", F.when(several, digest(F.array_join("kids.digest", ""))).otherwise(F.col("kids")[0]["digest"]))
    return rows


def _taken_apart(blocks: DataFrame) -> DataFrame:
    """(item, path, subroot, root) for every node in blocks that know the path above them."""
    rows = blocks
    for level in reversed(range(DIGITS)):
        rows = rows.select("n", "path", "subroot", "root", F.col("kids.digest").alias("all"), F.posexplode("kids").alias("at", "kid"))
        beside = F.struct(
            F.array_join(F.slice("all", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("all", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"),
        )
        path = F.when(F.col("n") > FANOUT**level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        rows = rows.select("n", path.alias("path"), "subroot", "root", F.col("kid.kids").alias("kids"))
    return rows.select(F.col("kids").alias("item"), "path", "subroot", "root")


def _proved(nodes: DataFrame, top: bool) -> DataFrame:
    """(item, path, subroot, root) for nodes (tree, rank, n, digest, item); `top` if they are all of one last tree."""
    blocks = written(_nested(nodes))
    if not blocks.filter(F.col("n") > BLOCK).isEmpty():
        place = F.struct("tree", "block").alias("item")
        above = _proved(blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest", place), top)
        return _taken_apart(blocks.join(above.select("item.*", "path", "subroot", "root"), ["tree", "block"]))
    if top:
        end = F.col("digest")
        return _taken_apart(blocks.select("n", "kids", F.array().cast(PATH).alias("path"), end.alias("subroot"), end.alias("root")))
    trees = blocks.select(F.lit("").alias("tree"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("item"))
    above = _proved(ranked(trees, "tree", [F.col("item.tree")]), True)
    return _taken_apart(blocks.join(above.select("item.*", "path", "root"), "tree"))


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """rows with `subroot` (of the row's group), `root` (of all) and `path` added.

    `leaf` names the column with the rows' digests (see row_digest); the rows
    should otherwise be narrow, as they are nested. Groups follow each other by
    their text's UTF-8 bytes, null first; rows of a group by `order`, null first,
    then by digest. Equal rows each have a leaf. An empty table gives no rows.
    Columns of rows with the names of the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    nodes = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*[rows[c] for c in rows.columns]).alias("item"))
    done = _proved(ranked(nodes, "tree", [F.col("item")[order], F.col("digest")]), False)
    return done.select("item.*", "subroot", "root", "path")
