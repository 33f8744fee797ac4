"""Repair conversations whose turns are out of order, missing, empty or cut off, with the cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant
in turns, ending with the assistant. Each turn can be kept, given another role
or deleted, and empty turns can be inserted. The edits are the edges of a
lattice: its columns are the turns, its rows what may come next. The cheapest
way through it is the repair.

The search runs from both ends with a heap each, in both cases column by
column towards the middle, where every crossing of the least cost is compared
and the one with the least audit (the edits' initials in order) wins. Long
conversations are cut into blocks of turns, which are searched apart, once per
state at either end; the blocks' costs are then chained. So no task needs more
of a conversation at once than a block of turns and a letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.frames import written
from gravida.llm.manifests import row_digest
from gravida.llm.ranks import ranked

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns searched at once.
BLOCK = 64

#: What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDS = (START, ASSISTANT)
#: A turn's code tells its role (other: x) and its fate: as it is, truncated, or to be deleted.
SOUND, CUT, DROPPED = "suax", "SUAX", "1234"

BLANK = r"^[\x20\x09-\x0D]*$"
UNENDED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"


def _edits(codes: str, i: int, state: int, last: bool) -> Iterator[tuple[str, int, int, int]]:
    """(initial, cost, column, state) of the edits possible before turn i when `state` came last."""
    following = ASSISTANT if state == USER else USER
    if i < len(codes) or last:
        yield "I", INSERT, i, following
    if i == len(codes):
        return
    yield "D", DELETE, i + 1, state
    code = codes[i]
    if code in DROPPED:
        return
    more = TRUNCATED if code in CUT else 0
    yield "R", REROLE + more, i + 1, following
    role = "suax".index(code.lower()) + 1
    if role == following or (role == SYSTEM and state == START):
        yield "K", more, i + 1, role


def _search(start: list[tuple[int, int]], edges, towards: int, goal: int, joined) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, audit) from any start node to each state of the column `goal`."""
    heap = [(0, towards * i, "", i, state) for i, state in start]
    heap.sort()
    done, found = set(), {}
    while heap:
        cost, _, audit, i, state = heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == goal:
            found[state] = cost, audit
        for initial, more, j, other in edges(i, state):
            if (j, other) not in done and towards * j <= towards * goal:
                heappush(heap, (cost + more, towards * j, joined(initial, audit), j, other))
    return found


@lru_cache(maxsize=50_000)
def block_repairs(codes: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, audit) of the best edits of a block of turns.

    Turns can be inserted before any turn of the block, after its turns only
    in the conversation's last block, which ends in a state that may end it.
    """
    middle = (len(codes) + 1) // 2
    into: dict[tuple[int, int], list[tuple[str, int, int, int]]] = {}
    for i in range(middle, len(codes) + 1):
        for state in STATES:
            for initial, cost, j, other in _edits(codes, i, state, last):
                into.setdefault((j, other), []).append((initial, cost, i, state))
    ahead = {
        a: _search([(0, a)], lambda i, s: _edits(codes, i, s, last), 1, middle, lambda x, audit: audit + x)
        for a in ((START,) if first else STATES)
    }
    ends = {ASSISTANT: ENDS} if last else {b: (b,) for b in STATES}
    back = {
        b: _search([(len(codes), s) for s in of], lambda i, s: into.get((i, s), ()), -1, middle, lambda x, audit: x + audit)
        for b, of in ends.items()
    }
    return [
        (a, b, *min((fore[s][0] + rear[s][0], fore[s][1] + rear[s][1]) for s in crossings))
        for a, fore in ahead.items()
        for b, rear in back.items()
        if (crossings := fore.keys() & rear.keys())
    ]


def chained(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest repair of consecutive blocks; for each the state before it and its audit.

    Costs to the end are added up from the last block on. Then the least audit
    among the cheapest ways is followed from the first. Two of them that leave
    the same state differ within the block, as each ends with one of its turns.
    """
    left = [{ASSISTANT: 0}]
    for repairs in reversed(blocks):
        costs: dict[int, int] = {}
        for a, b, cost, _ in repairs:
            if b in left[-1]:
                costs[a] = min(costs.get(a, 1 << 60), cost + left[-1][b])
        left.append(costs)
    left.reverse()
    state, way = START, []
    for repairs, here, after in zip(blocks, left, left[1:]):
        audit, b = min((x, b) for a, b, cost, x in repairs if a == state and b in after and cost + after[b] == here[a])
        way.append((state, audit))
        state = b
    return left[0][START], way


def _listed(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


#: Types of the columns made in Python, for Spark and for Arrow.
REPAIRS = "array<struct<a: int, b: int, cost: int, audit: string>>"
BEST = "struct<cost: long, ways: array<struct<state: int, audit: string>>>"
STEPS = "array<struct<turn: int, step: int, role: string>>"
ARROW_REPAIRS = _listed(a=pa.int32(), b=pa.int32(), cost=pa.int32(), audit=pa.string())
ARROW_BEST = pa.struct({"cost": pa.int64(), "ways": _listed(state=pa.int32(), audit=pa.string())})
ARROW_STEPS = _listed(turn=pa.int32(), step=pa.int32(), role=pa.string())


def _block_repairs(codes: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    of = zip(codes.to_pylist(), first.to_pylist(), last.to_pylist())
    names = ("a", "b", "cost", "audit")
    return pa.array([[dict(zip(names, x)) for x in block_repairs(*block)] for block in of], ARROW_REPAIRS)


def _chained(conversations: pa.Array) -> pa.Array:
    out = []
    for blocks in conversations.to_pylist():
        cost, way = chained([[tuple(x.values()) for x in repairs] for repairs in blocks])
        out.append({"cost": cost, "ways": [{"state": s, "audit": x} for s, x in way]})
    return pa.array(out, ARROW_BEST)


def _steps(codes: pa.Array, state: pa.Array, audit: pa.Array) -> pa.Array:
    """The turns that are left of each block: number in the block (none: inserted), running number, role if new."""
    out = []
    for turns, last, edits in zip(codes.to_pylist(), state.to_pylist(), audit.to_pylist()):
        turn, steps = 0, []
        for step, edit in enumerate(edits):
            following = ASSISTANT if last == USER else USER
            if edit != "D":
                last = "suax".index(turns[turn].lower()) + 1 if edit == "K" else following
                role = None if edit == "K" else ("user", "assistant")[last - USER]
                steps.append({"turn": None if edit == "I" else turn, "step": step, "role": role})
            turn += edit != "I"
        out.append(steps)
    return pa.array(out, ARROW_STEPS)


def _faults(rows: DataFrame) -> DataFrame:
    """Narrow rows (key, rank, n, turn, code) of numbered turns, with at most one fault each."""
    mark = row_digest(F.col("role"), F.col("text"))
    rows = rows.select("key", "rank", "n", "turn", F.left("role", F.lit(1)).alias("initial"), mark.alias("mark"),
                       F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(UNENDED).alias("unended"))
    first = rows.groupBy("key", "mark").agg(F.min("rank").alias("seen"))
    rows = rows.join(first, ["key", "mark"])
    fault = F.when(F.col("blank"), "blank").when(F.col("rank") > F.col("seen"), "duplicate").when(F.col("unended"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letters = F.when(fault == "truncated", F.lit(CUT)).when(fault.isNotNull(), F.lit(DROPPED)).otherwise(F.lit(SOUND))
    return rows.select("key", "rank", "n", "turn", fault.alias("fault"), F.translate(role, SOUND, "1234").alias("role"), letters.alias("letters")).select(
        "key", "rank", "n", "turn", "fault", F.substring("letters", F.col("role").cast("int"), F.lit(1)).alias("code")
    )


def _illegal(codes: Column) -> Column:
    """Neighbouring turns whose roles don't follow each other, from the codes of all turns."""
    roles = F.translate(codes, CUT + DROPPED, SOUND + SOUND)
    legal = [(F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au")]
    return (F.length(roles) - 1 - sum(legal)).cast("long")


@dataclass(frozen=True)
class Repaired:
    """`report`: a row per conversation; `turns`: the repaired turns, in the order of `place`."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repaired:
    """Repair every conversation; see the module's text for the method.

    report: the conversation's id; `gaps` (missing turn numbers); `blank`,
    `duplicate` (same role and text as an earlier turn), `truncated` (ends
    without . ! or ?), each turn counted once; `illegal` (neighbouring roles out
    of order); `cost` and `audit` of the edits. turns: id, `place`, `role`, `text`.

    Turns are taken by number, null first, then by role and text. A null role or
    text counts as empty, a null id as an id. Other columns are not read; an
    empty table gives empty results.
    """
    key = F.struct(F.col(conversation).alias("id")).alias("key")
    rows = turns.select(key, F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = written(ranked(rows, "key", [F.col("turn"), F.col("role"), F.col("text")]))
    faults = written(_faults(rows))

    block = F.floor(F.col("rank") / BLOCK)
    in_order = F.array_sort(F.collect_list(F.struct("rank", "code")))
    blocks = faults.groupBy("key", "n", block.alias("block")).agg(F.array_join(in_order["code"], "").alias("codes"))
    last = (F.col("block") + 1) * BLOCK >= F.col("n")
    blocks = blocks.withColumn("repairs", F.arrow_udf(_block_repairs, REPAIRS)("codes", F.col("block") == 0, last))
    whole = blocks.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("block", "codes", "repairs"))).alias("blocks"))
    whole = written(whole.select("key", F.col("blocks.codes").alias("codes"), F.arrow_udf(_chained, BEST)("blocks.repairs").alias("best")))

    def number(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = faults.groupBy("key").agg(gaps.alias("gaps"), number("blank"), number("duplicate"), number("truncated"))
    report = counts.join(whole, "key").select(
        F.col("key.id").alias(conversation), "gaps", "blank", "duplicate", "truncated",
        _illegal(F.array_join("codes", "")).alias("illegal"), "best.cost", F.array_join("best.ways.audit", "").alias("audit"),
    )

    ways = whole.select("key", F.posexplode(F.arrays_zip("codes", F.col("best.ways").alias("way"))).alias("block", "of"))
    steps = ways.select("key", "block", F.explode(F.arrow_udf(_steps, STEPS)("of.codes", "of.way.state", "of.way.audit")).alias("s"))
    steps = steps.select(
        "key", (F.col("block").cast("long") * BLOCK + F.col("s.turn")).alias("rank"),
        (F.col("block").cast("long") * 4 * BLOCK + F.col("s.step")).alias("place"), F.col("s.role").alias("new_role"),
    )
    repaired = steps.join(rows, ["key", "rank"], "left").select(
        F.col("key.id").alias(conversation), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(report, repaired)


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(conversation, sha256) of each conversation's lines `role:text`, in the order of `place`.

    A digest needs its text from start to end, so one task reads a conversation
    in sorted order, but never holds more of it than a batch.
    """
    lines = turns.select(F.struct(F.col(conversation).alias("id")).alias("key"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("key").sortWithinPartitions("key", "place").select("key", "line")
    key_type = lines.schema["key"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, kind = None, None, None
        for batch in batches:
            kind, keys, out = batch.schema.field(0).type, [], []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != now:
                    if state:
                        keys.append(now)
                        out.append(state.hexdigest())
                    now, state = key, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(out, pa.string())], ["key", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], ["key", "sha256"])

    return lines.mapInArrow(digests, f"key {key_type}, sha256 string").select(F.col("key.id").alias(conversation), "sha256")
