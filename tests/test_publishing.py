"""Held visits and views, over small stages made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from careloom.plans import model as MD
from careloom.plans.model import HELD_VISITS, ModelCheckError
from careloom.plans.refresh import Warehouse, publish_model
from careloom.plans.views import register_views
from careloom.schemas import CAREGIVERS, CARELOGS


def stage(spark, warehouse, caregivers, visits):
    def frame(spec, rows):
        return spark.createDataFrame([tuple(row.get(c) for c in spec.stage_schema.names) for row in rows], spec.stage_schema)

    noon = dt.datetime(2024, 1, 3, 12)
    warehouse.stage.publish({
        CAREGIVERS.name: frame(CAREGIVERS, [{"caregiver_id": c} for c in caregivers]),
        CARELOGS.name: frame(CARELOGS, [{"carelog_id": v, "caregiver_id": c, "clock_in_actual_datetime": noon,
                                         "clock_out_actual_datetime": noon + dt.timedelta(hours=1)} for v, c in visits])})


def test_unknown_caregivers_hold_back_their_visits_alone(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    visits = [("v1", "a"), ("v2", "late"), ("v3", "ghost"), ("v4", None)]
    stage(spark, warehouse, ["a"], visits)
    with pytest.raises(ModelCheckError):
        publish_model(warehouse)
    for caregivers, held in ((["a"], {"v2", "v3"}), (["a", "late"], {"v3"})):
        stage(spark, warehouse, caregivers, visits)
        publish_model(warehouse, hold_unknown=True)
        rows = warehouse.model.read(HELD_VISITS).collect()
        assert {r.carelog_id for r in rows} == held and all(r.reason for r in rows)
        assert {r.carelog_id for r in warehouse.model.read("model_carevisit").collect()} == {"v1", "v2", "v3"} - held


def test_views_move_on_with_the_model(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    stage(spark, warehouse, ["a"], [("v1", "a")])
    publish_model(warehouse)
    register_views(MD.read_model(warehouse.model))
    stage(spark, warehouse, ["a"], [("v1", "a"), ("v2", "a"), ("v3", None)])
    publish_model(warehouse)
    assert spark.sql("SELECT carelog_id FROM mart_completed_visits").count() == 2
    assert spark.sql("SELECT total_visits FROM mart_reliability_by_caregiver").first()[0] == 2
    stage(spark, warehouse, ["a"], [("v1", "stranger")])
    with pytest.raises(ModelCheckError):
        publish_model(warehouse)
    assert spark.sql("SELECT carelog_id FROM mart_completed_visits").count() == 2
