"""The nightly run publishes stage, model and reports; a rerun reproduces them."""

from __future__ import annotations

import uuid

from careloom import jobs
from careloom.plans.refresh import Warehouse
from careloom.schemas import CARELOGS


def test_nightly_refresh_rerun_is_stable(spark, sf0001, tmp_path):
    root = str(tmp_path / f"nightly-{uuid.uuid4().hex[:6]}")
    first = {r.name: r.row_count for r in jobs.nightly_refresh(spark, sf0001, root).collect()}
    assert len(first) == 21
    assert first["duration_stats"] == 1
    warehouse = Warehouse(spark, root)
    stage_once = warehouse.stage.read(CARELOGS.name)
    second = {r.name: r.row_count for r in jobs.nightly_refresh(spark, sf0001, root).collect()}
    assert second == first
    stage_twice = warehouse.stage.read(CARELOGS.name)
    assert warehouse.stage.latest_snapshot(CARELOGS.name) not in stage_once.inputFiles()[0]
    assert stage_once.exceptAll(stage_twice).count() == 0
    assert stage_twice.exceptAll(stage_once).count() == 0
    assert first["model_carevisit"] == jobs.model_carevisit(spark, sf0001).count()
    assert first["top_performers"] == jobs.top_performers(spark, sf0001).count()
