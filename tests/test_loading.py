"""Loads follow the exports as they are, in the order their lines were written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from careloom import jobs
from careloom.functions.cleaning import instant_of_clean
from careloom.plans import refresh, reports
from careloom.sources.exports import read_export_csv


def test_a_replaced_export_shows_in_the_next_call(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    for name in ("caregiver_file", "caregiver_reload", "carelog_file", "carelog_reload"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = jobs.visit_base(spark, folder).count()
    half = spark.read.parquet(f"{sf0001}/carelog_file.parquet").where("line_no < 600")
    half.write.mode("overwrite").parquet(f"{folder}/carelog_file.parquet")
    assert 0 < jobs.visit_base(spark, folder).count() < before


@pytest.mark.parametrize("splittable", [True, False])
def test_the_later_part_of_a_csv_folder_is_later(spark, tmp_path, splittable):
    (tmp_path / "part-0.csv").write_text("key,value\na,old\n")
    (tmp_path / "part-1.csv").write_text("key,value\n" + "".join(f"filler{k},x\n" for k in range(500)) + "a,new\n")
    frame = read_export_csv(spark, str(tmp_path), splittable)
    assert frame.where("key = 'a'").agg(F.max_by("value", "line_no")).first()[0] == "new"
    assert frame.select("line_no").distinct().count() == 502


def test_every_iso_instant_is_read(spark):
    texts = ["2024-01-03T08:00:00Z", "2024-01-03T08:00Z", "20240103T080000Z", "20240103T0900+0100", "2024-01-03 08:00:00.000+00:00"]
    rows = spark.createDataFrame([(t,) for t in [*texts, "2024-01-03", "2024-02-30T08:00Z"]], "t string").select(
        instant_of_clean(F.col("t")).cast("long")).collect()
    assert [row[0] for row in rows] == [1704268800] * 5 + [None] * 2


def test_reports_before_a_failing_one_are_written(spark, sf0001, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("no statistics")

    monkeypatch.setattr(reports.M, "duration_stats", fail)
    with pytest.raises(RuntimeError, match="no statistics"):
        jobs.nightly_refresh(spark, sf0001, str(tmp_path))
    run, = os.listdir(tmp_path / "reports")
    assert sorted(os.listdir(tmp_path / "reports" / run)) == ["reliability_issues", "top_performers"]


def test_clustered_write_of_no_visits(spark, tmp_path):
    none = spark.createDataFrame([], "caregiver_id string, start_at timestamp, in_at timestamp")
    assert refresh.clustered_carevisit_write(none, str(tmp_path / "out")).schema.names == none.columns
