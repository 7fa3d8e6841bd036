"""Every job as a function of ``(spark, folder)``.

`folder` holds the four exports as Parquet tables: ``caregiver_file``,
``caregiver_reload``, ``carelog_file`` and ``carelog_reload`` (text cells plus
``line_no``). Each function loads them, runs its job and returns the result as a
DataFrame. Stage and model are built lazily from the exports unless the job's purpose
is to publish them; those jobs write under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.plans import cover as CV
from careloom.plans import extract as X
from careloom.plans import forecast as FC
from careloom.plans import insights as I
from careloom.plans import mart_refresh as MR
from careloom.plans import marts as M
from careloom.plans import model as MD
from careloom.plans import payroll as P
from careloom.plans import quality as Q
from careloom.plans import refresh as RF
from careloom.plans import reports as R
from careloom.plans import stage as S
from careloom.plans import views as V
from careloom.plans.caredata import CareData
from careloom.schemas import CAREGIVERS, CARELOGS
from careloom.session import configure
from careloom.sources.exports import scan_lines


def _data(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> CareData:
    # Instants are computed zone-free, but collected timestamps render in the session
    # zone: pin it to UTC so results read the same in every session.
    configure(spark)
    return CareData.from_folder(spark, folder, loaded_at=loaded_at)


# -- scans, loads and load diagnostics ----------------------------------------------------

def scan_caregivers(spark: SparkSession, folder: str) -> DataFrame:
    """Both caregiver exports by header name, trimmed text, tagged with source and line."""
    return scan_lines(_data(spark, folder).caregiver_exports, CAREGIVERS)


def scan_carelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Both visit exports by header name, trimmed text, tagged with source and line."""
    return scan_lines(_data(spark, folder).carelog_exports, CARELOGS)


def ingest_caregivers(spark: SparkSession, folder: str,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load both caregiver exports into a new stage snapshot and return the stage."""
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(_data(spark, folder, loaded_at), warehouse, "caregivers")
    return warehouse.stage.read(CAREGIVERS.name)


def ingest_carelogs(spark: SparkSession, folder: str,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load both visit exports into a new stage snapshot and return the stage."""
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(_data(spark, folder, loaded_at), warehouse, "carelogs")
    return warehouse.stage.read(CARELOGS.name)


def ingest_load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines loaded and lines skipped for a missing key."""
    data = _data(spark, folder)
    both = S.load_metrics(data.caregiver_exports, CAREGIVERS).unionByName(
        S.load_metrics(data.carelog_exports, CARELOGS))
    return both.select("source", "lines_ok", "lines_skipped")


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file in load order: distinct keys inserted and updated."""
    data = _data(spark, folder)
    return S.merge_metrics(data.caregiver_exports, CAREGIVERS).unionByName(
        S.merge_metrics(data.carelog_exports, CARELOGS))


def ingest_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged visit key: first file, winning file and line, and line count."""
    return S.first_seen(_data(spark, folder).carelog_exports, CARELOGS)


def keyless_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.keyless_rows(_data(spark, folder))


def duplicate_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_source_keys(_data(spark, folder))


def carelog_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.cast_rejects(_data(spark, folder).carelog_exports, CARELOGS)


def caregiver_cast_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return S.cast_rejects(_data(spark, folder).caregiver_exports, CAREGIVERS)


def location_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return MD.location_name_conflicts(_data(spark, folder).stage_caregivers)


def orphan_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the first exports whose caregiver is not among the first caregivers."""
    first = _data(spark, folder).first_exports_only()
    return MD.orphan_visits(first.stage_carelog_facts, first.stage_caregivers)


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.data_quality_summary(_data(spark, folder))


# -- model --------------------------------------------------------------------------------

def _model_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _data(spark, folder).model[name]
    job.__name__ = name
    job.__doc__ = f"The model table ``{name}`` built from the staged exports."
    return job


dim_locations = _model_table("dim_locations")
dim_franchisor = _model_table("dim_franchisor")
dim_agency = _model_table("dim_agency")
dim_profile = _model_table("dim_profile")
dim_external_identifier = _model_table("dim_external_identifier")
dim_employment_status = _model_table("dim_employment_status")
dim_applicant_status = _model_table("dim_applicant_status")
model_caregiver = _model_table("model_caregiver")
model_carevisit = _model_table("model_carevisit")


def build_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load both stages, then rebuild, check and publish the nine model tables."""
    data = _data(spark, folder)
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(data, warehouse, "caregivers")
    RF.load_stage(data, warehouse, "carelogs")
    return RF.publish_model(warehouse)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return MD.row_counts(data.stage_caregivers, data.stage_carelog_facts, data.caregivers,
                         data.visits)


def carevisit_clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the visit fact clustered by caregiver and start time; read it back."""
    path = f"{RF.new_warehouse(spark, 'clustered')}/model_carevisit"
    return RF.clustered_carevisit_write(_data(spark, folder).visits, path)


# -- marts --------------------------------------------------------------------------------

def visit_base(spark: SparkSession, folder: str) -> DataFrame:
    return M.visit_base(_data(spark, folder).visits)


def completed_visits(spark: SparkSession, folder: str) -> DataFrame:
    return M.completed_visits(_data(spark, folder).visits)


def reliability_by_caregiver(spark: SparkSession, folder: str) -> DataFrame:
    return M.reliability_by_caregiver(_data(spark, folder).visits)


def agency_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return M.agency_reliability(_data(spark, folder).visits)


def duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return M.duration_stats(_data(spark, folder).visits)


def duration_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.duration_stats_approx(_data(spark, folder).visits)


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return M.duration_outliers(_data(spark, folder).visits)


def duration_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.duration_outliers_approx(_data(spark, folder).visits)


def documentation_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return M.documentation_consistency(_data(spark, folder).visits)


def documentation_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.documentation_consistency(_data(spark, folder).visits, approx_accuracy=10000)


def overtime_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return M.overtime_by_week(_data(spark, folder).visits)


def overtime_by_week_in_zone(spark: SparkSession, folder: str,
                             zone: str = "America/New_York") -> DataFrame:
    return M.overtime_by_week(_data(spark, folder).visits, zone=zone)


def weekly_hours_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return M.weekly_hours_all_weeks(_data(spark, folder).visits)


def caregiver_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per caregiver and scheduled week: visits, missed, scheduled, clocked and gap minutes."""
    return M.caregiver_week_gaps(_data(spark, folder).visits)


def overlapping_visits(spark: SparkSession, folder: str) -> DataFrame:
    return M.overlapping_visits(_data(spark, folder).visits)


def visit_shift_labels(spark: SparkSession, folder: str) -> DataFrame:
    return M.visit_shift_labels(_data(spark, folder).visits)


def agency_documentation(spark: SparkSession, folder: str) -> DataFrame:
    """Documentation measures rolled up to the agency that ran each visit."""
    return M.agency_documentation(_data(spark, folder).visits)


def mart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish the model and name its marts as SQL views; rows of each view."""
    data = _data(spark, folder)
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(data, warehouse, "caregivers")
    RF.load_stage(data, warehouse, "carelogs")
    RF.publish_model(warehouse)
    V.register_views(MD.read_model(warehouse.model))
    return V.view_counts(spark)


def visit_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Visits held back from the model on two nights, as their caregivers were unknown.

    The first night has the first export of each kind, the second adds the later ones.
    """
    data = _data(spark, folder)
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    held = []
    for night in (0, 1):
        tonight = CareData(data.caregiver_exports[night:night + 1], data.carelog_exports[night:night + 1])
        RF.load_stage(tonight, warehouse, "caregivers")
        RF.load_stage(tonight, warehouse, "carelogs")
        RF.publish_model(warehouse, hold_unknown=True)
        held.append(warehouse.model.read(MD.HELD_VISITS).select("carelog_id", F.lit(night).alias("night")))
    nights = held[0].unionByName(held[1]).groupBy("carelog_id").agg(
        *[F.max(F.col("night") == night).alias(name) for night, name in enumerate(["held_first", "held_last"])])
    staged = warehouse.stage.read(CARELOGS.name).select("carelog_id", "caregiver_id")
    return nights.join(staged, "carelog_id").select("carelog_id", "caregiver_id", "held_first", "held_last")


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marts as of the first visit export, then bring them up to the second one.

    Returns the rows that the second export added, changed and removed in each mart.
    """
    data = _data(spark, folder)
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(data, warehouse, "caregivers")
    for count in (1, 2):
        RF.load_stage(CareData(data.caregiver_exports, data.carelog_exports[count - 1:count]), warehouse, "carelogs")
        changes = MR.refresh_marts(warehouse)
    return changes


# -- follow-ups ---------------------------------------------------------------------------

def split_visit_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of split visits with each caregiver's clocked minutes."""
    return I.split_visit_chains(_data(spark, folder).visits)


def restated_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Caregiver weeks whose clocked minutes the later visit export changed."""
    data = _data(spark, folder)
    return I.restated_weeks(MD.carevisit_rows(data.first_exports_only().stage_carelog_facts),
                            MD.carevisit_rows(data.stage_carelog_facts))


def suspicious_documentation(spark: SparkSession, folder: str) -> DataFrame:
    """Visits with notes that deserve a second look."""
    data = _data(spark, folder)
    return I.suspicious_documentation(data.visits, data.stage_carelogs)


def caregiver_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of caregivers still working, by starting month and months since."""
    return I.caregiver_retention(_data(spark, folder).visits)


def missed_visit_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each upcoming visit is to be missed, so that cover can be arranged."""
    return FC.missed_visit_risk(_data(spark, folder).visits)


def staffing_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Visits expected to start by agency and hour of the coming four weeks."""
    return FC.staffing_forecast(_data(spark, folder).visits)


def cover_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Free caregivers who could take over each missed visit."""
    data = _data(spark, folder)
    return CV.cover_candidates(data.visits, data.caregivers)


def caregiver_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes clocked and worked by caregiver and day, for payroll."""
    return P.caregiver_timesheets(_data(spark, folder).visits)


def overtime_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the visits that ran into overtime, and add them up by the agency that pays."""
    path = f"{RF.new_warehouse(spark, 'overtime')}/charged_visits"
    P.charged_visits(_data(spark, folder).visits).withColumn(
        "overtime_mins", F.col("overtime_us") / F.lit(M.MINUTE)).write.parquet(path)
    return P.overtime_charges(spark.read.parquet(path))


def clock_edit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clock times that later export lines changed."""
    return P.clock_edit_audit(_data(spark, folder).carelog_exports)


def sanitized_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write the model with pseudonyms for outside analysts; returns its visits.

    Extracts with the same `secret` join with each other; without one, a random secret is used.
    """
    data = _data(spark, folder)
    return X.write_extract(data.visits, data.caregivers, RF.new_warehouse(spark, "extract"), secret)


# -- reports ------------------------------------------------------------------------------

def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_performers(_data(spark, folder).visits)


def reliability_issues(spark: SparkSession, folder: str) -> DataFrame:
    return R.reliability_issues(_data(spark, folder).visits)


def detailed_documenters(spark: SparkSession, folder: str) -> DataFrame:
    return R.detailed_documenters(_data(spark, folder).visits)


def clock_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return R.clock_anomalies(_data(spark, folder).visits)


def heavy_overtime_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return R.heavy_overtime_weeks(_data(spark, folder).visits)


def chronic_overtime(spark: SparkSession, folder: str) -> DataFrame:
    return R.chronic_overtime(_data(spark, folder).visits)


def chronic_overtime_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return R.chronic_overtime_all_weeks(_data(spark, folder).visits)


def agency_overtime(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return R.agency_overtime(data.visits, data.caregivers)


def agency_overtime_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return R.agency_overtime_all_weeks(data.visits, data.caregivers)


def shift_overtime_segments(spark: SparkSession, folder: str) -> DataFrame:
    return R.shift_overtime_segments(_data(spark, folder).visits)


def caregiver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return R.caregiver_scorecard(data.visits, data.caregivers)


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish the model, then write each of the ten reports to its own folder."""
    data = _data(spark, folder)
    warehouse = RF.Warehouse(spark, RF.new_warehouse(spark))
    RF.load_stage(data, warehouse, "caregivers")
    RF.load_stage(data, warehouse, "carelogs")
    RF.publish_model(warehouse)
    return RF.run_reports(warehouse)


def nightly_refresh(spark: SparkSession, folder: str, warehouse_root: str | None = None,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Ingest all four exports, rebuild the model and run the reports, in order."""
    warehouse = RF.Warehouse(spark, warehouse_root or RF.new_warehouse(spark))
    return RF.nightly_refresh(_data(spark, folder, loaded_at), warehouse, loaded_at)
