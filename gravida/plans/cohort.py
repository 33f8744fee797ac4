"""The cohort build: raw claims to visit level to pregnancy level.

These functions compose the operators into the study's tables.  They are
lazy (no action inside); the jobs in :mod:`gravida.plans.jobs` write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gravida.operators import episodes, visits

VISIT_LEVEL_COLUMNS = (
    *visits.VISIT_COLUMNS,
    "age",
    "age_risk",
    "dom",
    "subsid",
    "combined_date",
    "fin_g",
    "ref_start",
    "n_preg",
)


def assembled(tables: dict[str, DataFrame]) -> DataFrame:
    return visits.assemble_visits(
        tables["primary_care"], tables["hospital_claims"], tables["secondary_codes"], tables["enrollees"]
    )


def visit_events(tables: dict[str, DataFrame]) -> DataFrame:
    """Assembled visits with demographics, combined date and event flags."""
    return visits.with_events(visits.with_demographics(assembled(tables)))


def anchors(tables: dict[str, DataFrame]) -> DataFrame:
    return episodes.episode_anchors(visit_events(tables))


def visit_level_from_events(events: DataFrame) -> DataFrame:
    """Visit level from assembled visits that carry combined_date and event flags."""
    carried = episodes.attach_anchors(events, episodes.episode_anchors(events))
    return carried.select(*VISIT_LEVEL_COLUMNS)


def refs_from_visit_level(visit_level_df: DataFrame, max_k: int = 7) -> DataFrame:
    return episodes.pregnancy_refs(episodes.anchors_from_visit_level(visit_level_df), max_k)
