"""Stage loads from small dirty exports: cleaning, last line wins, failures and reruns.

All names, ids and notes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from careloom.plans import model as MD
from careloom.plans import stage as S
from careloom.schemas import CAREGIVERS, CARELOGS
from careloom.sources.exports import Export, read_export_csv, scan_lines
from careloom.sources.store import SnapshotStore

K1, K2, K3 = "a" * 24, "b" * 24, "c" * 24
VISIT_COLS = ("line_no", "carelog_id", "caregiver_id", "start_datetime", "end_datetime",
              "clock_in_actual_datetime", "clock_out_actual_datetime", "split",
              "general_comment_char_count", "documentation", "extra")


def visit_export(spark, rows, columns=VISIT_COLS):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}"
                                                 for c in columns))


def first_file(spark):
    return visit_export(spark, [
        (2, f"  {K1} ", "cg1", "2024-01-03T08:00:00Z", "2024-01-03T12:00:00Z",
         "2024-01-03T08:05:00Z", "", "True", "12.0", 'said "fine", then left', "x"),
        (3, "None", "cg1", "not-a-date", "", "", "", "", "12.5", "keyless line", "x"),
        (4, K2, "None", "2024-01-04T08:00:00-05:00", "", "", "", "yes", "1e2", "line\nbreak", "x"),
        (5, K1, "cg2", "2024-01-03T08:00:00Z", "2024-01-03T12:00:00Z",
         "2024-01-03T08:05:00Z", "2024-01-03T12:00:00Z", "false", "None", None, "x"),
    ])


def second_file(spark):
    # The reload lacks the split column and carries its columns in another order.
    cols = ("line_no", "general_comment_char_count", "caregiver_id", "carelog_id",
            "start_datetime", "end_datetime", "clock_in_actual_datetime",
            "clock_out_actual_datetime", "documentation")
    return visit_export(spark, [
        (2, "abc", "cg3", K3, "2024-01-05 08:00:00+00:00", None, None, None, None),
        (3, "7", "cg1", K2, "2024-01-04 13:00:00+00:00", None, None, None, "redone"),
    ], cols)


def exports(spark, files):
    return [Export(name, seq, frame) for seq, (name, frame) in enumerate(files)]


def test_scan_binds_by_name_and_trims(spark):
    ex = exports(spark, [("carelog_file", first_file(spark)), ("carelog_reload", second_file(spark))])
    lines = {(r.source, r.line_no): r for r in scan_lines(ex, CARELOGS).collect()}
    assert len(lines) == 6
    assert lines[("carelog_file", 2)].carelog_id == K1
    assert lines[("carelog_file", 3)].carelog_id == "None"
    assert lines[("carelog_reload", 2)].split is None
    assert lines[("carelog_reload", 2)].clock_in_method is None
    assert lines[("carelog_file", 4)].documentation == "line\nbreak"


def test_stage_rules(spark):
    ex = exports(spark, [("carelog_file", first_file(spark)), ("carelog_reload", second_file(spark))])
    stage = {r.carelog_id: r for r in S.build_stage(ex, CARELOGS).collect()}
    assert set(stage) == {K1, K2, K3}
    # Line 5 replaces line 2 whole: its NULL documentation and count win.
    assert stage[K1].caregiver_id == "cg2" and stage[K1].documentation is None
    assert stage[K1].general_comment_char_count is None and stage[K1].split is False
    # The reload replaces K2 entirely, including columns it lacks.
    assert stage[K2].caregiver_id == "cg1" and stage[K2].split is None
    assert stage[K2].general_comment_char_count == 7
    assert stage[K2].start_datetime == dt.datetime(2024, 1, 4, 13)
    assert stage[K3].general_comment_char_count is None
    metrics = {r.source: r for r in S.load_metrics(ex, CARELOGS).collect()}
    assert (metrics["carelog_file"].lines_ok, metrics["carelog_file"].lines_skipped) == (3, 1)
    assert metrics["carelog_file"].rejected_lines == 0
    merged = {r.source: (r.keys_inserted, r.keys_updated)
              for r in S.merge_metrics(ex, CARELOGS).collect()}
    assert merged == {"carelog_file": (2, 0), "carelog_reload": (1, 1)}
    seen = {r.carelog_id: r for r in S.first_seen(ex, CARELOGS).collect()}
    assert (seen[K2].first_source, seen[K2].winning_source, seen[K2].winning_line_no,
            seen[K2].lines) == ("carelog_file", "carelog_reload", 3, 2)


def _caregivers(spark, rows):
    return spark.createDataFrame(rows, "line_no long, caregiver_id string, status string, "
                                       "locations_id string, location_name string, "
                                       "applicant_status string, agency_id string")


def test_model_checks_fail_without_publishing(spark, tmp_path):
    root = str(tmp_path / f"wh-{uuid.uuid4().hex[:6]}")
    store = SnapshotStore(spark, root)
    cg = [Export("caregiver_file", 0, _caregivers(spark, [
        (2, "cg1", "active", "100", "Office A", "hired", "1"),
        (3, "cg2", " Active", "100", "Office A", "Hired", "1")]))]
    visits = [Export("carelog_file", 0, first_file(spark))]
    stage_cg = S.build_stage(cg, CAREGIVERS)
    stage_cl = S.build_stage(visits, CARELOGS)
    # cg2 is known, so the first build passes.
    counts = {r.table_name: r.row_count for r in MD.build_model(stage_cg, stage_cl, store).collect()}
    assert counts["model_caregiver"] == 2 and counts["model_carevisit"] == 1
    published = store.latest_snapshot("model_carevisit")
    # An unknown caregiver fails the build and leaves the published model in place.
    unknown = [Export("carelog_file", 0, visit_export(spark, [
        (2, K3, "ghost", None, None, None, None, None, None, None, None)]))]
    with pytest.raises(MD.ModelCheckError):
        MD.build_model(stage_cg, S.build_stage(unknown, CARELOGS), store)
    assert store.latest_snapshot("model_carevisit") == published
    assert MD.model_carevisit(S.build_stage(unknown, CARELOGS), stage_cg).count() == 0
    # One location with two names fails too.
    two_names = [Export("caregiver_file", 0, _caregivers(spark, [
        (2, "cg1", "active", "100", "Office A", "hired", "1"),
        (3, "cg2", "active", "100", "", "hired", "1")]))]
    stage_two = S.build_stage(two_names, CAREGIVERS)
    assert [(r.locations_id, r.names) for r in MD.location_name_conflicts(stage_two).collect()] == [
        ("100", 2)]
    assert MD.dim_locations(stage_two).count() == 0
    with pytest.raises(MD.ModelCheckError):
        MD.build_model(stage_two, stage_cl, store)
    caregivers = {r.caregiver_id: r for r in MD.model_caregiver(stage_cg).collect()}
    assert caregivers["cg1"].is_active is True and caregivers["cg2"].is_active is False
    statuses = [(r.employment_status_id, r.employment_status)
                for r in MD.dim_employment_status(stage_cg).orderBy("employment_status_id").collect()]
    assert statuses == [(1, "Active"), (2, "active")]


def test_csv_export_round_trip(spark, tmp_path):
    path = os.path.join(str(tmp_path), f"visits-{uuid.uuid4().hex[:6]}.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("carelog_id,caregiver_id,documentation,general_comment_char_count\n")
        out.write(f'{K1}, cg1 ,"said ""fine"", then, left",12\n')
        out.write(f'{K2},cg2,"two\nlines — café",1e2\n')
    frame = read_export_csv(spark, path)
    stage = {r.carelog_id: r for r in S.build_stage(
        [Export("carelog_file", 0, frame)], CARELOGS).collect()}
    assert stage[K1].caregiver_id == "cg1"
    assert stage[K1].documentation == 'said "fine", then, left'
    assert stage[K2].documentation == "two\nlines — café"
    assert stage[K2].general_comment_char_count == 100
    assert stage[K1].split is None
    order = frame.select("line_no").orderBy("line_no").collect()
    assert order[0][0] < order[1][0]


def test_csv_exports_stage_like_parquet_exports(spark, sf0001, tmp_path):
    from careloom.plans.caredata import CAREGIVER_EXPORTS, CARELOG_EXPORTS, CareData

    folder = str(tmp_path / f"csv-{uuid.uuid4().hex[:6]}")
    paths = {}
    for name in CAREGIVER_EXPORTS + CARELOG_EXPORTS:
        frame = spark.read.parquet(f"{sf0001}/{name}.parquet").orderBy("line_no")
        # Quoted cells keep their commas, doubled quotes and line breaks.
        (frame.drop("line_no").coalesce(1).write.option("header", True).option("escape", '"')
         .option("quoteAll", True).option("emptyValue", "").csv(f"{folder}/{name}"))
        paths[name] = f"{folder}/{name}"
    loaded_at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    csv = CareData.from_csv(spark, [paths[n] for n in CAREGIVER_EXPORTS],
                            [paths[n] for n in CARELOG_EXPORTS], loaded_at=loaded_at)
    parquet = CareData.from_folder(spark, sf0001, loaded_at=loaded_at)
    for got, want in ((csv.stage_carelogs, parquet.stage_carelogs),
                      (csv.stage_caregivers, parquet.stage_caregivers)):
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
