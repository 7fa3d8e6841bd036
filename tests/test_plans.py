"""Physical plan shape of the batch jobs: JVM-only, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from careloom import jobs

BATCH_JOBS = ["reliability_by_caregiver", "duration_outliers", "documentation_consistency",
              "overlapping_visits", "shift_overtime_segments", "agency_overtime",
              "caregiver_scorecard", "clock_anomalies", "model_caregiver", "dim_locations",
              "merge_metrics", "duplicate_source_keys", "ingest_first_seen"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_is_jvm_only_without_pairs(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, f"{name} plans {node}"


def test_visit_jobs_skip_the_notes_column(spark, sf0001):
    text = plan_text(jobs.clock_anomalies(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and not any("documentation" in s for s in schemas)


def test_status_lookups_are_broadcast(spark, sf0001):
    # The lookups hold at most 32,767 labels (smallint key), so the join broadcasts them.
    text = plan_text(jobs.model_caregiver(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_merge_combines_map_side(spark, sf0001):
    text = plan_text(jobs.ingest_first_seen(spark, sf0001))
    physical = text.split("== Physical Plan ==")[1]
    assert "partial_" in physical
