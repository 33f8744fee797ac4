"""Find personal data in texts: by its form, and in the contexts where such data stands.

Addresses, card and phone numbers have a form of their own and are the seeds.
Other identifiers (customer, passport or account numbers) have none, but stand
after the same words: "my number is ...". So the words before the seeds become
patterns. A pattern counts as much as the share of its values that are known,
and values after a pattern that counts enough become known in turn. Scores and
known values are worked out anew over the graph of patterns and values, a few
times, by grouping and joining; then every value after a good pattern is
marked in its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side, written

KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans found by their context.
CONTEXT = "context"

# Each starts where a search from left to right would find its first match, so no text is searched twice:
# the name before an address is read backwards from its @, and a number starts where its digits start.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: An identifier without a form of its own has this many digits in a row, and this many characters at most.
DIGITS = re.compile(r"[0-9]{4}")
LONGEST = 64
SPACE = re.compile(r"\s")
AROUND = ".,;:!?\"'()[]{}<>*#|=&%$"
#: Words of a pattern, looked for in so many characters before a value.
WORDS, BEFORE = 2, 80

#: Bootstrapping: rounds, known values that a pattern needs, and the share of its values that must be known.
ROUNDS = 3
LEAST_KNOWN = 3
LEAST_SHARE = 0.7


def luhn(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double, less 9 if above 9."""
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def formed(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all data with a form of its own, by kind, then start."""
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in NAME:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def pattern(text: str, start: int) -> str:
    """The words before a place, in lower case."""
    return " ".join(text[max(start - BEFORE, 0) : start].lower().split()[-WORDS:])


def formless(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of words with several digits in a row, outside the places taken."""
    end = 0
    for m in DIGITS.finditer(text):
        start = m.start()
        if start < end:
            continue
        while start > end and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, m.end())
        end = space.start() if space else len(text)
        word = text[start:end].strip(AROUND)
        first = text.index(word, start)
        last = first + len(word)
        if len(word) <= LONGEST and not any(a < last and first < b for _, a, b in taken):
            yield first, last


SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
VALUE = pa.struct({"pattern": pa.string(), "value": pa.string(), "known": pa.bool_(), "start": pa.int32(), "end": pa.int32()})
SCANNED = """formed array<struct<kind: string, start: int, end: int>>,
 values array<struct<pattern: string, value: string, known: boolean, start: int, end: int>>"""


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text in the last column replaced by its formed data and by all values after words."""
    for batch in batches:
        all_formed, all_values = [], []
        for text in batch.column(batch.num_columns - 1).to_pylist():
            found = formed(text) if text else []
            places = [(a, b, True) for _, a, b in found] + [(a, b, False) for a, b in formless(text or "", found)]
            values = [(pattern(text, a), text[a:b].lower(), known, a, b) for a, b, known in places]
            all_formed.append([dict(zip(("kind", "start", "end"), x)) for x in found])
            all_values.append([dict(zip(("pattern", "value", "known", "start", "end"), x)) for x in values if x[0]])
        columns = [*batch.columns[:-1], pa.array(all_formed, pa.list_(SPAN)), pa.array(all_values, pa.list_(VALUE))]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "formed", "values"])


def good_patterns(values: DataFrame) -> DataFrame:
    """The patterns of (pattern, value, known) after which mostly personal data stands."""
    links = written(values.groupBy("pattern", "value").agg(F.max("known").alias("known")))
    # Only patterns that some seed stands after can ever count: each round's new values come from these.
    known = links.filter("known").select("value").distinct()
    good = None
    for _ in range(ROUNDS):
        told = links.join(small_side(known.withColumn("_told", F.lit(True))), "value", "left")
        share = F.count("_told") / F.count("*")
        good = told.groupBy("pattern").agg(F.count("_told").alias("known"), share.alias("share"))
        good = small_side(good.filter((F.col("known") >= LEAST_KNOWN) & (F.col("share") >= LEAST_SHARE)).select("pattern"))
        known = known.union(links.join(good, "pattern").select("value")).distinct()
    return good


def find_personal_data(docs: DataFrame, text: str = "text", identity: str = "doc_id") -> DataFrame:
    """(identity, formed, context) for every row of docs, without its text.

    `formed` holds (kind, start, end) of the data with a form of its own, by
    KINDS, then start; `context` (start, end) of what stands where such data
    does. Places are code points, the end exclusive. Null and empty texts have
    none. Rows with the same id, null too, are looked at one by one. Other
    columns are not read.
    """
    rows = docs.select(F.col(identity).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.mapInArrow(_scanned, f"id {kind}, {SCANNED}").withColumn("row", F.monotonically_increasing_id())
    rows = written(rows)
    values = rows.select("row", F.explode("values").alias("v")).select("row", "v.*")
    good = good_patterns(values)
    found = values.filter(~F.col("known")).join(good, "pattern").groupBy("row")
    found = found.agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("context"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return rows.join(found, "row", "left").select(F.col("id").alias(identity), "formed", F.coalesce("context", none).alias("context"))


def joined_spans(spans: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, a digest of the places, and all places."""
    found = find_personal_data(read(spark, sf_dir, "documents"))
    context = F.transform("context", lambda s: F.struct(F.lit(CONTEXT).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    counts = [F.size(F.filter("formed", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(F.col("formed")), 256).alias("base_sha256"), joined_spans(F.concat("formed", context)).alias("spans")
    )
