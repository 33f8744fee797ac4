"""Find secrets in texts with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams: any match
holds all trigrams of at least one alternative. The index lists, for every
trigram that some query asks for, the documents that hold it; intersecting
these lists leaves the documents in which a rule can match at all, and only
they are searched with it. A rule without mandatory trigrams searches every
text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.frames import read, small_side

#: An expression's literal part is followed through at most so many alternatives.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)


def _literals(parsed) -> tuple[set[str], bool]:
    """What a match can begin with (lower case), and whether these are whole matches."""
    found = {""}
    for kind, value in parsed:
        if kind is kinds.LITERAL:
            options, whole = {chr(value).lower()}, True
        elif kind is kinds.SUBPATTERN:
            options, whole = _literals(value[-1])
        elif kind is kinds.BRANCH:
            parts = [_literals(x) for x in value[1]]
            options, whole = set().union(*[x for x, _ in parts]), all(w for _, w in parts)
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            options, whole = {chr(v).lower() for _, v in value}, True
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            options, whole = _literals(value[2])
            options = options | {""}
        else:
            return found, False
        if len(found) * len(options) > MOST_ALTERNATIVES:
            return found, False
        found = {a + b for a in found for b in options}
        if not whole:
            return found, False
    return found, True


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of trigrams; a match's lower-cased text holds all of one. Empty: no such query."""
    starts, _ = _literals(parser.parse(pattern))
    query = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in starts}
    shortest = [q for q in query if not any(other < q for other in query)]
    return sorted(shortest, key=sorted) if all(query) else []


def candidates(docs: DataFrame, text: str, identity: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows (id, kinds): the rules with a trigram query that a document's trigrams satisfy."""
    asked = [(r.kind, n, t) for r in rules for n, q in enumerate(trigram_query(r.pattern)) for t in sorted(q)]
    trigrams = sorted({t for _, _, t in asked})
    lower = F.lower(F.col(text))
    postings = docs.select(F.col(identity).alias("id"), lower.alias("low")).select(
        "id", F.explode(F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), t) for t in trigrams]))).alias("trigram")
    )
    uses = F.create_map(
        *[
            x
            for t in trigrams
            for x in (F.lit(t), F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("n")) for k, n, u in asked if u == t]))
        ]
    )
    needed = F.create_map(
        *[x for r in rules for n, q in enumerate(trigram_query(r.pattern)) for x in (F.lit(f"{r.kind} {n}"), F.lit(len(q)))]
    )
    return (
        postings.select("id", "trigram", F.explode(uses[F.col("trigram")]).alias("use"))
        .groupBy("id", "use")
        .agg(F.count_distinct("trigram").alias("held"))
        .filter(F.col("held") == needed[F.concat_ws(" ", "use.kind", "use.n")])
        .groupBy("id")
        .agg(F.collect_set("use.kind").alias("kinds"))
    )


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) of a rule's matches, in code points, end exclusive.

    The texts between the matches and the matches themselves add up to the
    positions.
    """
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.arrays_zip(
        F.transform(between, F.char_length).alias("gap"),
        F.transform(whole, F.char_length).alias("length"),
        F.transform(counted, F.char_length).alias("counted"),
    )
    nothing = "cast(array() as array<struct<start: int, rank: int, end: int, kind: string>>)"
    start = F.struct(F.lit(0).alias("at"), F.expr(nothing).alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["length"], F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        return F.struct(
            end.alias("at"),
            F.when(x["counted"] >= rule.least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(lengths, start, step, lambda s: s["out"])


def find_secrets(
    docs: DataFrame, text: str = "text", identity: str = "doc_id", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """docs with `secrets` added: an array of (start, rank, end, kind) by start, then by the rules' order.

    Null and empty texts have none. Rows with the same id, null too, share their
    index entries, which can only add searches. A column of docs named secrets
    is replaced.
    """
    docs = docs.drop("secrets")
    found = small_side(candidates(docs, text, identity, rules).withColumnsRenamed({"id": "_id", "kinds": "_kinds"}))
    joined = docs.join(found, F.col(identity).eqNullSafe(F.col("_id")), "left")
    none = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string>>)")
    per_rule = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            possible = F.array_contains("_kinds", rule.kind)
        else:
            possible = F.col(text).rlike(_at_least(rule))
        per_rule.append(F.when(possible, spans(F.col(text), rule, order)).otherwise(none))
    return joined.select(*[docs[c] for c in docs.columns], F.array_sort(F.concat(*per_rule)).alias("secrets"))


def _at_least(rule: Rule) -> str:
    """For a rule that repeats one class: the same expression for matches that are long enough."""
    repeated = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    return f"{repeated[1]}{{{rule.least}}}" if repeated else rule.pattern


def joined_spans(secrets: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: counts of the base kinds, a digest of their places, and all places."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
