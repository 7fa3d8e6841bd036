"""Column specifications of the exports, the stage tables and the model tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eighteen caregiver export columns, in stage order.
CAREGIVER_COLUMNS = (
    "franchisor_id", "agency_id", "subdomain", "profile_id", "caregiver_id", "external_id",
    "first_name", "last_name", "email", "phone_number", "gender", "applicant",
    "birthday_date", "onboarding_date", "location_name", "locations_id",
    "applicant_status", "status",
)

# The fifteen visit export columns, in stage order.
CARELOG_COLUMNS = (
    "franchisor_id", "agency_id", "carelog_id", "caregiver_id", "parent_id",
    "start_datetime", "end_datetime", "clock_in_actual_datetime", "clock_out_actual_datetime",
    "clock_in_method", "clock_out_method", "status", "split", "documentation",
    "general_comment_char_count",
)


@dataclass(frozen=True)
class StageSpec:
    """How one kind of export becomes its typed stage table."""

    name: str
    key: str
    columns: tuple[str, ...]
    bool_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    instant_columns: tuple[str, ...] = ()
    count_columns: tuple[str, ...] = ()

    def spark_type(self, column: str) -> T.DataType:
        if column in self.bool_columns:
            return T.BooleanType()
        if column in self.date_columns:
            return T.DateType()
        if column in self.instant_columns:
            return T.TimestampType()
        if column in self.count_columns:
            return T.IntegerType()
        return T.StringType()

    @property
    def cast_columns(self) -> tuple[str, ...]:
        """Columns whose text can fail its typed cast and so fail a file's load."""
        return self.date_columns + self.instant_columns + self.count_columns

    @property
    def stage_schema(self) -> T.StructType:
        fields = [T.StructField(c, self.spark_type(c), c != self.key) for c in self.columns]
        fields.append(T.StructField("_ingested_at", T.TimestampType(), True))
        return T.StructType(fields)

    @property
    def scan_schema(self) -> T.StructType:
        fields = [T.StructField("source", T.StringType(), False),
                  T.StructField("line_no", T.LongType(), False)]
        fields += [T.StructField(c, T.StringType(), True) for c in self.columns]
        return T.StructType(fields)


CAREGIVERS = StageSpec(
    name="stage_caregivers",
    key="caregiver_id",
    columns=CAREGIVER_COLUMNS,
    bool_columns=("applicant",),
    date_columns=("birthday_date", "onboarding_date"),
)

CARELOGS = StageSpec(
    name="stage_carelogs",
    key="carelog_id",
    columns=CARELOG_COLUMNS,
    bool_columns=("split",),
    instant_columns=("start_datetime", "end_datetime",
                     "clock_in_actual_datetime", "clock_out_actual_datetime"),
    count_columns=("general_comment_char_count",),
)

# Model tables, in build order.
MODEL_TABLES = (
    "dim_locations", "dim_franchisor", "dim_agency", "dim_profile", "dim_external_identifier",
    "dim_employment_status", "dim_applicant_status", "model_caregiver", "model_carevisit",
)

MODEL_CAREGIVER_SCHEMA = T.StructType([
    T.StructField("caregiver_id", T.StringType(), False),
    T.StructField("franchisor_id", T.StringType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("locations_id", T.StringType()),
    T.StructField("profile_id", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("applicant_status_id", T.ShortType()),
    T.StructField("employment_status_id", T.ShortType()),
    T.StructField("is_active", T.BooleanType()),
])

MODEL_CAREVISIT_SCHEMA = T.StructType([
    T.StructField("carelog_id", T.StringType(), False),
    T.StructField("caregiver_id", T.StringType(), False),
    T.StructField("agency_id", T.StringType()),
    T.StructField("franchisor_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("end_at", T.TimestampType()),
    T.StructField("in_at", T.TimestampType()),
    T.StructField("out_at", T.TimestampType()),
    T.StructField("clock_in_method", T.StringType()),
    T.StructField("clock_out_method", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("is_split", T.BooleanType()),
    T.StructField("comment_chars", T.IntegerType()),
])
