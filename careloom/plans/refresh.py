"""Store-backed jobs: stage loads, model publishing, report export and the nightly run."""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.plans import model as MD
from careloom.plans import reports as R
from careloom.plans import views as V
from careloom.plans.caredata import CareData
from careloom.plans.ingest import IngestReport, ingest
from careloom.schemas import CAREGIVERS, CARELOGS, MODEL_TABLES
from careloom.session import checkpoint_dir
from careloom.sources.scratch import materialize
from careloom.sources.store import SnapshotStore

logger = logging.getLogger(__name__)


def new_warehouse(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh folder for stage, model and report snapshots under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/careloom-{name}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Folders of one deployment: stage and model snapshot stores and report outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stage = SnapshotStore(spark, f"{self.root}/stage")
        self.model = SnapshotStore(spark, f"{self.root}/model")
        self.marts = SnapshotStore(spark, f"{self.root}/marts")
        self.reports = f"{self.root}/reports"


def load_stage(data: CareData, warehouse: Warehouse, kind: str,
               loaded_at: dt.datetime | None = None, load_id: str | None = None) -> IngestReport:
    """Load one kind of export (``caregivers`` or ``carelogs``); returns its line counts."""
    spec, exports = ((CAREGIVERS, data.caregiver_exports) if kind == "caregivers"
                     else (CARELOGS, data.carelog_exports))
    report = ingest(exports, spec, warehouse.stage, loaded_at or data.loaded_at, load_id=load_id)
    for source, lines in report.lines_ok.items():
        logger.info("%s: %s lines loaded, %s skipped", source, lines, report.lines_skipped[source])
    return report


def publish_model(warehouse: Warehouse, hold_unknown: bool = False) -> DataFrame:
    """Rebuild and publish the model from the published stage; ``table_name, row_count``.

    If the session has named the marts as views, they show the new model from then on.
    `hold_unknown` as in :func:`careloom.plans.model.build_model`.
    """
    stage_cg = warehouse.stage.read(CAREGIVERS.name)
    stage_cl = warehouse.stage.read(CARELOGS.name)
    counts = MD.build_model(stage_cg, stage_cl, warehouse.model, hold_unknown)
    if V.views_registered(warehouse.spark):
        V.register_views(MD.read_model(warehouse.model))
    return counts


def run_reports(warehouse: Warehouse) -> DataFrame:
    """Run the ten reports over the published model, each written to its own folder.

    Reports are built and written one after the other; the first failure stops the run and
    leaves the earlier ones in place. Each folder holds the rows in the report's order, from
    part file to part file. Returns ``report, rows``.
    """
    visits = warehouse.model.read("model_carevisit")
    caregivers = warehouse.model.read("model_caregiver")
    builders, run_id, rows = R.report_builders(visits, caregivers), uuid.uuid4().hex[:12], []
    for name in R.REPORTS:
        path = f"{warehouse.reports}/{run_id}/{name}"
        builders[name]().write.mode("errorifexists").parquet(path)
        rows.append((name, warehouse.spark.read.parquet(path).count()))
    return warehouse.spark.createDataFrame(rows, "report string, rows bigint")


def nightly_refresh(data: CareData, warehouse: Warehouse,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Ingest caregivers, then visits; rebuild the model; run all reports.

    A failing step raises and stops the run, leaving what earlier steps published in
    place. Returns ``name, row_count`` for the two stage tables, the nine model tables
    and the ten reports (21 rows).
    """
    load_stage(data, warehouse, "caregivers", loaded_at)
    load_stage(data, warehouse, "carelogs", loaded_at)
    model_counts = publish_model(warehouse)
    report_counts = run_reports(warehouse)
    stage_cg, stage_cl = (warehouse.stage.read(spec.name) for spec in (CAREGIVERS, CARELOGS))
    stage_counts = (stage_cg.select(F.lit(CAREGIVERS.name).alias("name"),
                                    F.count("*").cast("bigint").alias("row_count"))
                    .unionByName(stage_cl.select(F.lit(CARELOGS.name).alias("name"),
                                                 F.count("*").cast("bigint").alias("row_count"))))
    rows = (stage_counts.collect()
            + [(r["table_name"], r["row_count"]) for r in model_counts.collect()]
            + [(r["report"], r["rows"]) for r in report_counts.collect()])
    return warehouse.spark.createDataFrame(rows, "name string, row_count bigint")


def _cells(visits: DataFrame, bits: int) -> DataFrame:
    """`visits` with `_cell`, its place on a Z-curve through caregivers and start times.

    Caregivers fall into up to ``2 ** bits`` ranges of ids, each with about as many of them,
    and start times into as many equal spans. The curve takes a bit from either in turn.
    """
    spans = 1 << bits
    ranges = materialize(visits.select("caregiver_id").distinct().repartitionByRange(spans, "caregiver_id").withColumn(
        "_range", F.spark_partition_id()), "caregiver-ranges")
    first, last = visits.agg(F.min(F.unix_micros("start_at")), F.max(F.unix_micros("start_at"))).first()
    width = max(1, -(-((last or 0) - (first or 0) + 1) // spans))
    span = F.coalesce(F.floor((F.unix_micros("start_at") - (first or 0)) / width), F.lit(spans - 1)).cast("int")
    placed = visits.join(ranges, "caregiver_id", "left").withColumn("_span", span)
    cell = F.lit(0)
    for bit in range(bits):
        for place, column in ((2 * bit, "_range"), (2 * bit + 1, "_span")):
            cell = cell.bitwiseOR(F.shiftleft(F.shiftright(F.coalesce(column, F.lit(0)), bit).bitwiseAND(F.lit(1)), place))
    return placed.withColumn("_cell", cell).drop("_range", "_span")


def clustered_carevisit_write(visits: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write the visit fact laid out for its two read paths; return it read back.

    Files follow a Z-curve through caregivers and start times, and rows are ordered by
    ``caregiver_id``, then ``start_at`` within each. A file thus holds few caregivers and a short
    time: Parquet statistics let a read of one caregiver's visits skip most files, and also a
    read by an ``in_at``/``out_at`` range, since a visit's clock-in lies near its scheduled start.
    """
    n = files or max(16, int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bits = max(1, math.ceil(math.log2(n) / 2) + 1)
    (_cells(visits, bits).repartitionByRange(n, "_cell", "caregiver_id", "start_at")
     .sortWithinPartitions("caregiver_id", "start_at", "in_at").drop("_cell").select(visits.columns)
     .write.mode("errorifexists").option("maxRecordsPerFile", 10_000_000).parquet(path))
    return visits.sparkSession.read.schema(visits.schema).parquet(path)


__all__ = ["Warehouse", "new_warehouse", "load_stage", "publish_model", "run_reports",
           "nightly_refresh", "clustered_carevisit_write", "MODEL_TABLES"]
