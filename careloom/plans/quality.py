"""Data-quality diagnostics over the exports, the stage and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.plans import marts as M
from careloom.plans import reports as R
from careloom.plans import stage as S
from careloom.plans.caredata import CareData
from careloom.schemas import CAREGIVERS, CARELOGS


def keyless_rows(data: CareData) -> DataFrame:
    """Export lines skipped because their key is missing, over all four exports."""
    return S.keyless_lines(data.caregiver_exports, CAREGIVERS).unionByName(
        S.keyless_lines(data.carelog_exports, CARELOGS))


def duplicate_source_keys(data: CareData) -> DataFrame:
    return S.duplicate_keys(data.caregiver_exports, CAREGIVERS).unionByName(
        S.duplicate_keys(data.carelog_exports, CARELOGS))


def unreadable_counts(data: CareData) -> DataFrame:
    """Staged visits whose comment count text was present but did not convert."""
    facts = data.stage_carelog_facts
    return facts.filter(F.col(S.UNREADABLE_COUNT)).select("carelog_id")


def data_quality_summary(data: CareData) -> DataFrame:
    """One row per check with its count of suspect inputs or visits (eight rows)."""
    visits = data.visits
    checks = {
        "keyless_lines": keyless_rows(data),
        "repeated_keys": duplicate_source_keys(data),
        "cast_rejects": S.cast_rejects(data.caregiver_exports, CAREGIVERS).unionByName(
            S.cast_rejects(data.carelog_exports, CARELOGS)),
        "visits_without_caregiver": data.stage_carelog_facts.filter(F.col("caregiver_id").isNull()),
        "missed_visits": visits.filter(M.is_missed()),
        "clock_anomalies": R.clock_anomalies(visits),
        "unreadable_counts": unreadable_counts(data),
        "overlapping_visits": M.overlapping_visits(visits),
    }
    out = None
    for name, frame in checks.items():
        one = frame.select(F.lit(name).alias("check"), F.count("*").cast("bigint").alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out
