"""Bring a stored pregnancy level up to date with newly loaded records.

A pregnancy depends on nothing but its mother's own records, so only members
with new ones are built again; all others keep their stored rows.  The
refreshed level goes to a folder of its own and the stored one stays as it
is, so a run that was stopped can simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.operators import conditions
from gravida.plans.jobs import _write_read, pregnancy_level_of
from gravida.sources.claims import read_claims, require_columns

#: Raw tables whose rows tell when they were loaded.
LOADED_TABLES = ("primary_care", "hospital_claims")
KEY = ("member_id", "n_preg")


def loaded_since(since: datetime) -> Column:
    """Was the record loaded at this time (UTC if it names no zone) or later?"""
    at = since if since.tzinfo else since.replace(tzinfo=timezone.utc)
    return F.col("loaded_at") >= F.timestamp_seconds(F.lit(int(at.timestamp())))


def level_before(spark: SparkSession, source_dir: str, since: datetime, out_dir: str) -> DataFrame:
    """The pregnancy level of the records loaded before ``since``, stored under ``out_dir``."""
    tables = read_claims(spark, source_dir)
    tables |= {t: tables[t].where(~loaded_since(since)) for t in LOADED_TABLES}
    return pregnancy_level_of(spark, tables, out_dir)


def level_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(member_id, n_preg, change, changed_columns) of all pregnancies that differ."""
    columns = sorted(set(new.columns) - set(KEY))
    differing = ", ".join(f"if(o.{c} <=> n.{c}, null, '{c}')" for c in columns)
    both = old.withColumn("__old", F.lit(True)).alias("o").join(new.withColumn("__new", F.lit(True)).alias("n"), list(KEY), "full")
    change = F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed").otherwise("changed")
    named = F.when(change == "changed", F.expr(f"array_compact(array({differing}))")).otherwise(F.array().cast("array<string>"))
    rows = both.select(*KEY, change.alias("change"), named.alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


@dataclass(frozen=True)
class Refreshed:
    level: DataFrame
    changes: DataFrame


def refresh_pregnancy_level(spark: SparkSession, stored_level: str, source_dir: str, since: datetime, out_dir: str) -> Refreshed:
    """The level stored at ``stored_level`` with all records loaded from ``since`` on taken in.

    Writes ``out_dir/pregnancy_level`` and ``out_dir/changes``; ``out_dir`` must
    not hold the stored level.  Where a late record renumbers a member's
    pregnancies, the report compares those with the same number.
    """
    if stored_level.rstrip("/").startswith(out_dir.rstrip("/") + "/"):
        raise ValueError("the refreshed level needs a folder outside that of the stored one")
    stored = spark.read.parquet(stored_level)
    require_columns(stored, [*conditions.PREGNANCY_LEVEL_KEYS], "stored pregnancy level")
    tables = read_claims(spark, source_dir)
    late = [tables[t].where(loaded_since(since)).select("member_id") for t in LOADED_TABLES]
    members = late[0].union(late[1]).where("member_id IS NOT NULL").distinct()
    members = _write_read(spark, members, f"{out_dir}/refreshed_members")

    own = {t: tables[t].join(members, "member_id", "left_semi") for t in (*LOADED_TABLES, "enrollees")}
    rebuilt = pregnancy_level_of(spark, tables | own, f"{out_dir}/rebuilt")
    kept = stored.join(members, "member_id", "left_anti")
    level = _write_read(spark, kept.unionByName(rebuilt), f"{out_dir}/pregnancy_level")
    old = stored.join(members, "member_id", "left_semi")
    return Refreshed(level, _write_read(spark, level_changes(old, rebuilt), f"{out_dir}/changes"))
