"""The relational model built from the two stage tables.

Seven lookups (locations, franchisor, agency, profile, external id, employment status,
applicant status), the caregiver entity and the visit fact. The lazy builders below
return each table; :func:`build_model` checks keys and references and publishes all
nine tables as one snapshot, or nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.schemas import MODEL_TABLES
from careloom.sources.scratch import materialize
from careloom.sources.store import SnapshotStore, mark_keys

# A smallint surrogate key numbers at most this many labels.
MAX_STATUS_LABELS = 32767


class ModelCheckError(RuntimeError):
    """The model violates a key, reference or naming rule; nothing was published."""


def _nulled_empty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


# -- lookups ------------------------------------------------------------------------------

def location_names(stage_caregivers: DataFrame) -> DataFrame:
    """Per location id named by a caregiver: distinct names (NULL counts as a name)."""
    located = stage_caregivers.filter(F.col("locations_id").isNotNull()).select(
        "locations_id", _nulled_empty("location_name").alias("name"))
    return (located.groupBy("locations_id")
            .agg(F.max("name").alias("name"),
                 (F.count_distinct("name")
                  + F.max(F.when(F.col("name").isNull(), 1).otherwise(0))).alias("names")))


def location_name_conflicts(stage_caregivers: DataFrame) -> DataFrame:
    """Location ids carrying two or more names; any one fails the model build."""
    return (location_names(stage_caregivers).filter(F.col("names") > 1)
            .select("locations_id", F.col("names").cast("bigint").alias("names")))


def dim_locations(stage_caregivers: DataFrame, fail_empty: bool = True) -> DataFrame:
    """One row per location id with its office name; no rows if a location has two names."""
    names = location_names(stage_caregivers)
    dim = names.select("locations_id", "name")
    if fail_empty:
        conflicts = names.filter(F.col("names") > 1).select(F.count("*")).scalar()
        dim = dim.filter(conflicts == 0)
    return dim


def _distinct_ids(column: str, *stages: DataFrame) -> DataFrame:
    frames = [s.select(column) for s in stages]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col(column).isNotNull()).distinct()


def dim_franchisor(stage_caregivers: DataFrame, stage_carelogs: DataFrame) -> DataFrame:
    """Every franchisor id on a staged caregiver or visit; ``name`` is never filled."""
    return _distinct_ids("franchisor_id", stage_caregivers, stage_carelogs).select(
        "franchisor_id", F.lit(None).cast("string").alias("name"))


def dim_agency(stage_caregivers: DataFrame, stage_carelogs: DataFrame) -> DataFrame:
    """Every agency id on a staged caregiver or visit; ``name`` is never filled."""
    return _distinct_ids("agency_id", stage_caregivers, stage_carelogs).select(
        "agency_id", F.lit(None).cast("string").alias("name"))


def dim_profile(stage_caregivers: DataFrame) -> DataFrame:
    return _distinct_ids("profile_id", stage_caregivers)


def dim_external_identifier(stage_caregivers: DataFrame) -> DataFrame:
    return (stage_caregivers.select("external_id")
            .filter(F.col("external_id").isNotNull() & (F.col("external_id") != ""))
            .distinct())


def _status_lookup(stage_caregivers: DataFrame, label: str, id_name: str,
                   label_name: str) -> DataFrame:
    """Distinct labels numbered 1, 2, ... in code-point order.

    The distinct label set is bounded by the smallint key (at most 32,767 labels), so
    numbering it in one ordered window is safe whatever the data volume.
    """
    labels = stage_caregivers.select(F.col(label).alias(label_name)).filter(
        F.col(label_name).isNotNull()).distinct()
    # Binary collation orders strings by UTF-8 bytes, which is code-point order.
    numbered = labels.withColumn(
        id_name, F.row_number().over(Window.orderBy(F.col(label_name))))
    too_many = F.col(id_name) > F.lit(MAX_STATUS_LABELS)
    return numbered.select(
        F.when(~too_many, F.col(id_name)).otherwise(
            F.raise_error(F.lit(f"more than {MAX_STATUS_LABELS} {label_name} labels"))
        ).cast("smallint").alias(id_name),
        label_name)


def dim_employment_status(stage_caregivers: DataFrame) -> DataFrame:
    return _status_lookup(stage_caregivers, "status", "employment_status_id", "employment_status")


def dim_applicant_status(stage_caregivers: DataFrame) -> DataFrame:
    return _status_lookup(stage_caregivers, "applicant_status", "applicant_status_id",
                          "applicant_status")


# -- entity and fact ----------------------------------------------------------------------

def model_caregiver(stage_caregivers: DataFrame, employment: DataFrame | None = None,
                    applicant: DataFrame | None = None) -> DataFrame:
    """One row per staged caregiver with foreign keys, status keys and ``is_active``.

    The two status lookups hold at most 32,767 rows each (their key is a smallint), so
    broadcasting them is size-safe.
    """
    employment = employment if employment is not None else dim_employment_status(stage_caregivers)
    applicant = applicant if applicant is not None else dim_applicant_status(stage_caregivers)
    joined = (stage_caregivers
              .join(F.broadcast(employment),
                    stage_caregivers["status"] == employment["employment_status"], "left")
              .join(F.broadcast(applicant),
                    stage_caregivers["applicant_status"] == applicant["applicant_status"],
                    "left"))
    return joined.select(
        stage_caregivers["caregiver_id"],
        stage_caregivers["franchisor_id"],
        stage_caregivers["agency_id"],
        stage_caregivers["locations_id"],
        stage_caregivers["profile_id"],
        F.when(stage_caregivers["external_id"] != "", stage_caregivers["external_id"]).alias(
            "external_id"),
        applicant["applicant_status_id"],
        employment["employment_status_id"],
        F.coalesce(stage_caregivers["status"] == "active", F.lit(False)).alias("is_active"),
    )


def carevisit_rows(stage_carelogs: DataFrame) -> DataFrame:
    """Staged visits that name a caregiver, renamed to the fact table's columns."""
    return stage_carelogs.filter(F.col("caregiver_id").isNotNull()).select(
        "carelog_id", "caregiver_id", "agency_id", "franchisor_id",
        _nulled_empty("parent_id").alias("parent_id"),
        F.col("start_datetime").alias("start_at"),
        F.col("end_datetime").alias("end_at"),
        F.col("clock_in_actual_datetime").alias("in_at"),
        F.col("clock_out_actual_datetime").alias("out_at"),
        "clock_in_method", "clock_out_method",
        F.col("status").alias("status_code"),
        F.col("split").alias("is_split"),
        F.col("general_comment_char_count").alias("comment_chars"),
    )


def unknown_caregiver_ids(visits: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Caregiver ids named by visits but absent from `caregivers`.

    Visits are first reduced to their distinct caregiver ids (combined map-side), so a
    caregiver holding a large share of all visits costs one row, not a skewed join.
    """
    named = visits.select("caregiver_id").filter(F.col("caregiver_id").isNotNull()).distinct()
    return named.join(caregivers.select("caregiver_id"), "caregiver_id", "left_anti")


def orphan_visits(stage_carelogs: DataFrame, stage_caregivers: DataFrame) -> DataFrame:
    """Staged visits whose non-NULL caregiver matches no staged caregiver."""
    unknown = unknown_caregiver_ids(stage_carelogs, stage_caregivers)
    return (stage_carelogs.select("carelog_id", "caregiver_id")
            .join(unknown, "caregiver_id", "left_semi")
            .select("carelog_id", "caregiver_id"))


def model_carevisit(stage_carelogs: DataFrame, caregivers: DataFrame,
                    fail_empty: bool = True) -> DataFrame:
    """The visit fact; no rows if any visit names an unknown caregiver."""
    visits = carevisit_rows(stage_carelogs)
    if fail_empty:
        unknown = unknown_caregiver_ids(visits, caregivers).select(F.count("*")).scalar()
        visits = visits.filter(unknown == 0)
    return visits


@dataclass
class Model:
    """The nine model tables as DataFrames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def model_tables(stage_caregivers: DataFrame, stage_carelogs: DataFrame,
                 fail_empty: bool = True) -> Model:
    employment = dim_employment_status(stage_caregivers)
    applicant = dim_applicant_status(stage_caregivers)
    caregiver = model_caregiver(stage_caregivers, employment, applicant)
    return Model({
        "dim_locations": dim_locations(stage_caregivers, fail_empty),
        "dim_franchisor": dim_franchisor(stage_caregivers, stage_carelogs),
        "dim_agency": dim_agency(stage_caregivers, stage_carelogs),
        "dim_profile": dim_profile(stage_caregivers),
        "dim_external_identifier": dim_external_identifier(stage_caregivers),
        "dim_employment_status": employment,
        "dim_applicant_status": applicant,
        "model_caregiver": caregiver,
        "model_carevisit": model_carevisit(stage_carelogs, caregiver, fail_empty),
    })


# -- checks and publishing ----------------------------------------------------------------

MODEL_KEYS = {
    "dim_locations": "locations_id",
    "dim_franchisor": "franchisor_id",
    "dim_agency": "agency_id",
    "dim_profile": "profile_id",
    "dim_external_identifier": "external_id",
    "dim_employment_status": "employment_status_id",
    "dim_applicant_status": "applicant_status_id",
    "model_caregiver": "caregiver_id",
    "model_carevisit": "carelog_id",
}

# Visits kept out of the model, and why.
HELD_VISITS = "held_visits"
UNKNOWN_CAREGIVER = "its caregiver has not been delivered"

UNIQUE_LABELS = {
    "dim_employment_status": "employment_status",
    "dim_applicant_status": "applicant_status",
}


def key_violations(table: DataFrame, key: str) -> DataFrame:
    """Key values that repeat, or are NULL."""
    return (table.groupBy(key).count()
            .filter(F.col(key).isNull() | (F.col("count") > 1)))


def check_model(tables: dict[str, DataFrame], stage_caregivers: DataFrame) -> list[str]:
    """All failed checks, as messages; empty when the model is sound.

    Every check is a count of violating rows; the counts are unioned into one small
    result so the whole check runs as a single job.
    """
    checks: list[tuple[str, DataFrame]] = []
    for name, key in MODEL_KEYS.items():
        checks.append((f"{name}: duplicate or NULL {key}", key_violations(tables[name], key)))
    for name, label in UNIQUE_LABELS.items():
        checks.append((f"{name}: duplicate {label}", key_violations(tables[name], label)))
    checks.append(("model_carevisit: visit names an unknown caregiver",
                   unknown_caregiver_ids(tables["model_carevisit"], tables["model_caregiver"])))
    checks.append(("dim_locations: a location id carries two names",
                   location_name_conflicts(stage_caregivers)))
    counts = None
    for message, violations in checks:
        one = violations.select(F.lit(message).alias("check"), F.count("*").alias("n"))
        counts = one if counts is None else counts.unionByName(one)
    return [r["check"] for r in counts.collect() if r["n"] > 0]


def build_model(stage_caregivers: DataFrame, stage_carelogs: DataFrame,
                store: SnapshotStore, hold_unknown: bool = False) -> DataFrame:
    """Rebuild all nine model tables, check them, and publish them together.

    With `hold_unknown`, visits that name an unknown caregiver do not fail the build. They are
    left out of the model and stand in the table ``held_visits`` of the same snapshot, with
    the reason, until a build finds their caregiver.

    The tables are written to a new, uncommitted snapshot; the checks then read the
    written tables (key columns only); only if every check passes is the snapshot
    committed. On failure :class:`ModelCheckError` is raised and the earlier model stays
    the readable one. Returns ``table_name, row_count`` of the published tables.
    """
    spark = store.spark
    model = model_tables(stage_caregivers, stage_carelogs, fail_empty=False)
    snapshot_id = store.new_snapshot_id()
    tables = list(MODEL_TABLES)
    if hold_unknown:
        visits = model["model_carevisit"]
        unknown = materialize(unknown_caregiver_ids(visits, stage_caregivers), "unknown-caregivers")
        # Nearly all visits name a known caregiver and need no join.
        marked = mark_keys(visits, unknown, ["caregiver_id"], "_may_be_held")
        sound, doubtful = marked.where("NOT _may_be_held"), marked.where("_may_be_held")
        held = doubtful.join(unknown, "caregiver_id", "left_semi").select("carelog_id", "caregiver_id", F.lit(UNKNOWN_CAREGIVER).alias("reason"))
        store.write(snapshot_id, HELD_VISITS, held)
        model.tables["model_carevisit"] = sound.select(visits.columns).unionByName(
            doubtful.join(unknown, "caregiver_id", "left_anti").select(visits.columns))
        tables.append(HELD_VISITS)
    for name in MODEL_TABLES:
        store.write(snapshot_id, name, model[name])
    written = {name: store.read(name, snapshot_id) for name in MODEL_TABLES}
    problems = check_model(written, stage_caregivers)
    if problems:
        raise ModelCheckError("; ".join(problems))
    store.commit(snapshot_id, tables)
    counts = None
    for name in MODEL_TABLES:
        one = written[name].select(F.lit(name).alias("table_name"),
                                   F.count("*").cast("bigint").alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return spark.createDataFrame(counts.collect(), counts.schema)


def read_model(store: SnapshotStore) -> Model:
    return Model({name: store.read(name) for name in MODEL_TABLES})


def row_counts(stage_caregivers: DataFrame, stage_carelogs: DataFrame,
               caregivers: DataFrame, visits: DataFrame) -> DataFrame:
    """One row reconciling stage and model row counts."""
    def count_of(df: DataFrame, name: str) -> Column:
        return df.select(F.count("*")).scalar().alias(name)

    return stage_caregivers.sparkSession.range(1).select(
        count_of(stage_caregivers, "stage_caregivers"),
        count_of(stage_carelogs, "stage_carelogs"),
        count_of(caregivers, "model_caregiver"),
        count_of(visits, "model_carevisit"),
    )
