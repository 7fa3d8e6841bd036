"""Lazy access to the stage, the model and the visit fact from a set of exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from careloom.plans.model import Model, model_tables
from careloom.plans.stage import UNREADABLE_COUNT, build_stage
from careloom.schemas import CAREGIVERS, CARELOGS
from careloom.sources.exports import Export, read_export_csv, read_export_table
from careloom.sources.scratch import materialize

# Export tables in load order, as landed next to each other in one folder.
CAREGIVER_EXPORTS = ("caregiver_file", "caregiver_reload")
CARELOG_EXPORTS = ("carelog_file", "carelog_reload")


def exports_in_folder(spark: SparkSession, folder: str, names: tuple[str, ...]) -> list[Export]:
    """The named Parquet exports under `folder`, in the given load order."""
    return [Export(name, seq, read_export_table(spark, f"{folder.rstrip('/')}/{name}.parquet"))
            for seq, name in enumerate(names)]


@dataclass
class CareData:
    """The caregiver and visit exports of one load, and everything derived from them.

    The caregiver stage and the visit facts are read by a reference check and again by
    the job itself. They are written to shared storage when first asked for, anew for each
    instance: a later call reads the exports as they are then, and a lost executor loses
    nothing. The visit facts leave out the notes text, the widest column.
    """

    caregiver_exports: list[Export]
    carelog_exports: list[Export]
    loaded_at: dt.datetime | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    caregiver_names: tuple[str, ...] = CAREGIVER_EXPORTS,
                    carelog_names: tuple[str, ...] = CARELOG_EXPORTS,
                    loaded_at: dt.datetime | None = None) -> CareData:
        return cls(exports_in_folder(spark, folder, caregiver_names),
                   exports_in_folder(spark, folder, carelog_names), loaded_at)

    @classmethod
    def from_csv(cls, spark: SparkSession, caregiver_paths: list[str], carelog_paths: list[str],
                 loaded_at: dt.datetime | None = None, splittable: bool = False) -> CareData:
        """Exports as headed CSV files, each list in load order."""
        def exports(paths: list[str], names: tuple[str, ...]) -> list[Export]:
            return [Export(names[i] if i < len(names) else f"export_{i}", i,
                           read_export_csv(spark, p, splittable)) for i, p in enumerate(paths)]
        return cls(exports(caregiver_paths, CAREGIVER_EXPORTS),
                   exports(carelog_paths, CARELOG_EXPORTS), loaded_at)

    def first_exports_only(self) -> CareData:
        """The same data as if only the first export of each kind had been loaded."""
        return CareData(self.caregiver_exports[:1], self.carelog_exports[:1], self.loaded_at)

    @cached_property
    def stage_caregivers(self) -> DataFrame:
        return materialize(build_stage(self.caregiver_exports, CAREGIVERS, self.loaded_at), "stage-caregivers")

    @cached_property
    def stage_carelogs(self) -> DataFrame:
        return build_stage(self.carelog_exports, CARELOGS, self.loaded_at)

    @cached_property
    def stage_carelog_facts(self) -> DataFrame:
        """The visit stage without the notes text: every column the model uses.

        It also carries the internal flag ``_unreadable_count`` of the winning line, for
        the quality checks: the visit fact, the reference check and the checks all derive
        from it.
        """
        return materialize(build_stage(
            self.carelog_exports, CARELOGS, self.loaded_at,
            columns=[c for c in CARELOGS.columns if c != "documentation"], extra=[UNREADABLE_COUNT]), "visit-facts")

    @cached_property
    def model(self) -> Model:
        return model_tables(self.stage_caregivers, self.stage_carelog_facts)

    @property
    def visits(self) -> DataFrame:
        """The visit fact, ``model_carevisit``."""
        return self.model["model_carevisit"]

    @property
    def caregivers(self) -> DataFrame:
        """The caregiver entity, ``model_caregiver``."""
        return self.model["model_caregiver"]
