"""Readers for the caregiver and visit exports.

An export is a headed CSV file. It reaches Spark either as the file itself or as a
Parquet table of the same cells (all text) plus ``line_no``, the line's position in the
file (the header is line 1). Either way columns bind by header name: a column the file
lacks becomes NULL and extra columns are dropped.

An :class:`Export` names one file in load order; ``seq`` is its position in that order,
so "later file, then larger line" is the order ``(seq, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.functions.cleaning import trim_cell
from careloom.schemas import StageSpec


# Flag of lines whose number of cells differs from the header's.
RAGGED = "_ragged"
_BROKEN_LINE = "_broken_line"


@dataclass(frozen=True)
class Export:
    """One export file: its name (the ``source`` tag), load position and cells."""

    source: str
    seq: int
    frame: DataFrame


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """An export already landed as Parquet: text cells plus ``line_no``."""
    return spark.read.parquet(path)


def read_export_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """A headed CSV export read as text by header name, with a ``line_no`` order column.

    An export may be a folder of part files; ascending code points of their names give their
    order, whatever their sizes. ``line_no`` increases from line to line and from part to
    part, which is all the last-line-wins rule needs.

    Quoted cells may hold commas, doubled quotes, backslashes and line breaks, so the default
    reads each file whole (``multiLine``) and in parallel with the others. ``splittable=True``
    also splits files, which must then be free of embedded line breaks.

    A line with too many or too few cells is flagged in ``_ragged``; loads refuse its export.
    Parts whose header differs from the others' fail the read.
    """
    reader = (spark.read.option("header", True)
              .option("escape", '"')
              .option("multiLine", not splittable)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    header = reader.csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header.columns, _BROKEN_LINE]])
    frame = (reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _BROKEN_LINE)
             .option("enforceSchema", False).option("columnPruning", False).schema(schema).csv(path))
    # Spark reads large files first, so the order comes from each line's file name and split.
    # A split holds no more lines than bytes; lines of later splits therefore stay larger.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    placed = frame.select(
        *header.columns, F.col(_BROKEN_LINE).isNotNull().alias(RAGGED), name.alias("_file"),
        (F.col("_metadata.file_block_start") + row + 2).alias("_place"))
    names = sorted({unquote(file).rsplit("/", 1)[-1] for file in frame.inputFiles()})
    parts = spark.createDataFrame(list(enumerate(names)), "_part long, _file string")
    # As many rows as the folder has files, all of which are listed here anyway.
    return placed.join(F.broadcast(parts), "_file").withColumn(
        "line_no", F.col("_part") * (1 << 44) + F.col("_place")).drop("_file", "_part", "_place")


def bind_columns(frame: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The named columns of an export, NULL text where the export lacks one."""
    present = set(frame.columns)
    return [F.col(c).cast("string").alias(c) if c in present
            else F.lit(None).cast("string").alias(c) for c in columns]


def scan_lines(exports: Sequence[Export], spec: StageSpec, with_seq: bool = False) -> DataFrame:
    """All lines of the exports as one frame of trimmed text cells.

    Columns: ``source``, ``line_no`` and the spec's columns (with `with_seq` also ``_seq``,
    the load position, and ``_ragged``). Keyless and repeated lines are kept; nothing but the
    trimming is converted.
    """
    frames = []
    for export in exports:
        ragged = F.col(RAGGED) if RAGGED in export.frame.columns else F.lit(False)
        bound = export.frame.select(
            ragged.alias(RAGGED),
            F.lit(export.source).alias("source"),
            F.col("line_no").cast("bigint").alias("line_no"),
            *bind_columns(export.frame, spec.columns),
        )
        place = [F.lit(export.seq).alias("_seq"), F.col(RAGGED)] if with_seq else []
        trimmed = bound.select(
            "source", "line_no", *[trim_cell(c).alias(c) for c in spec.columns], *place)
        frames.append(trimmed)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
