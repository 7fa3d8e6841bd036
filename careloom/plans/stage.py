"""From export lines to the typed stage tables, and the load diagnostics around them.

The stage load, per kind of export (caregivers or visits), files taken in load order:

1. scan: bind columns by name, trim cells, tag ``source`` and ``line_no``;
2. clean: ``''`` and ``None`` become NULL, booleans, dates, instants and counts are cast;
3. skip lines whose key is NULL, counting them;
4. validate: a keyed line with a cell that does not cast fails its file; the load keeps
   the files before the first failing one;
5. merge: the last line per key wins (later file, then larger line) onto the prior stage.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import cleaning as C
from careloom.operators.upsert import upsert_last_wins
from careloom.schemas import StageSpec
from careloom.sources.exports import RAGGED, Export, scan_lines

logger = logging.getLogger(__name__)

# Internal line flag: a count cell held text that is no readable number.
UNREADABLE_COUNT = "_unreadable_count"

# Sequence number above every file: "no file failed".
_NO_FAILURE = 2 ** 31 - 1


class LoadError(RuntimeError):
    """A file holds a ragged line, or a keyed one whose cell does not cast; its load is refused."""

    def __init__(self, source: str, rejects: int):
        super().__init__(f"{source}: {rejects} line(s) have too many or too few cells, or one that does not cast")
        self.source = source
        self.rejects = rejects


def reject_flag(spec: StageSpec, column: str) -> Column:
    if column in spec.date_columns:
        return C.date_reject(column)
    if column in spec.instant_columns:
        return C.instant_reject(column)
    if column in spec.count_columns:
        return C.count_reject(column)
    return F.lit(False)


def line_key(spec: StageSpec) -> Column:
    return C.clean_text(spec.key)


def clean_lines(lines: DataFrame, spec: StageSpec) -> DataFrame:
    """Typed lines: ``source``, ``line_no``, ``_seq``, typed columns and ``_rejected``.

    Three small projections: NULL-clean every (trimmed) cell; derive typed values (and
    the parsed number of count cells); flag ragged lines and keyed ones holding a cast reject.
    """
    ragged = F.col(RAGGED) if RAGGED in lines.columns else F.lit(False)
    cleaned = lines.select(
        "source", "line_no", "_seq", ragged.alias(RAGGED),
        *[F.when(~F.col(c).isin(*C.NULL_TEXTS), F.col(c)).alias(c) for c in spec.columns])
    typed_cols = []
    for c in spec.columns:
        text = F.col(c)
        if c in spec.bool_columns:
            typed_cols.append(C.bool_of_clean(text).alias(c))
        elif c in spec.date_columns:
            typed_cols += [C.date_of_clean(text).alias(c), text.alias(f"_text_{c}")]
        elif c in spec.instant_columns:
            typed_cols += [C.instant_of_clean(text).alias(c), text.alias(f"_text_{c}")]
        elif c in spec.count_columns:
            typed_cols += [C.number_of_clean(text).alias(f"_num_{c}"),
                           text.isNotNull().alias(f"_has_{c}")]
        else:
            typed_cols.append(text)
    typed = cleaned.select("source", "line_no", "_seq", RAGGED, *typed_cols)
    counted = typed.select(
        "*", *[C.count_of_number(F.col(f"_num_{c}")).alias(c) for c in spec.count_columns])
    flags = []
    for c in spec.cast_columns:
        if c in spec.count_columns:
            flags.append(C.count_reject_of(F.col(f"_num_{c}"), F.col(c)))
        else:
            flags.append(C.cast_reject_of(F.col(f"_text_{c}"), F.col(c)))
    rejected = F.lit(False)
    for f in flags:
        rejected = rejected | f
    unreadable = F.lit(False)
    for c in spec.count_columns:
        unreadable = unreadable | (F.col(f"_has_{c}") & F.col(c).isNull())
    return counted.select("source", "line_no", "_seq", *spec.columns,
                          (F.col(RAGGED) | (F.col(spec.key).isNotNull() & rejected)).alias("_rejected"),
                          unreadable.alias(UNREADABLE_COUNT))


# -- diagnostics over the raw lines -------------------------------------------------------

def load_metrics(exports: Sequence[Export], spec: StageSpec) -> DataFrame:
    """Per file: lines with a key (repeats counted again), lines skipped, cast rejects."""
    lines = clean_lines(scan_lines(exports, spec, with_seq=True), spec)
    keyed = F.col(spec.key).isNotNull()
    counts = (lines.groupBy("source", "_seq")
              .agg(F.count_if(keyed).alias("lines_ok"),
                   F.count_if(~keyed).alias("lines_skipped"),
                   F.count_if(F.col("_rejected")).alias("rejected_lines")))
    # A file without lines counts too.
    files = lines.sparkSession.createDataFrame([(e.source, e.seq) for e in exports], "source string, _seq int")
    return files.join(counts, ["source", "_seq"], "left").na.fill(0)


def first_failing_seq(exports: Sequence[Export], spec: StageSpec) -> int:
    """Load position of the first file with a keyed cast reject, which a warning names."""
    lines = clean_lines(scan_lines(exports, spec, with_seq=True), spec)
    seq, source = lines.filter("_rejected").agg(F.min("_seq"), F.min_by("source", "_seq")).first()
    if seq is None:
        return _NO_FAILURE
    logger.warning("%s holds a ragged line or a cell that does not cast; it and later files are left out", source)
    return seq


def keyless_lines(exports: Sequence[Export], spec: StageSpec) -> DataFrame:
    """Lines skipped because their key is NULL, empty, blank or ``None``."""
    lines = scan_lines(exports, spec)
    return lines.filter(line_key(spec).isNull()).select("source", "line_no")


def cast_rejects(exports: Sequence[Export], spec: StageSpec) -> DataFrame:
    """One row per keyed line's cell that fails its typed cast."""
    lines = scan_lines(exports, spec).filter(line_key(spec).isNotNull())
    cells = F.array(*[
        F.when(reject_flag(spec, c), F.struct(F.lit(c).alias("column_name"),
                                              C.clean_text(c).alias("value")))
        for c in spec.cast_columns])
    return (lines.select("source", "line_no", line_key(spec).alias("key_value"),
                         F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("r"))
            .select("source", "line_no", "key_value", "r.column_name", "r.value"))


def duplicate_keys(exports: Sequence[Export], spec: StageSpec) -> DataFrame:
    """Keys on two or more lines of one file: line count, distinct versions, last line.

    A version is a distinct combination of all the file's cleaned cells (every column of
    the file except ``line_no``, NULLs equal). Repeated keys are found first from the key
    column alone (combined map-side); only their lines are then grouped by all cells, so
    the wide rows of the other lines are never shuffled. The semi-join is planned by
    adaptive execution, which broadcasts the repeated-key set only once measured small.
    """
    frames = []
    for export in exports:
        cells = [c for c in export.frame.columns if c != "line_no"]
        cleaned = export.frame.select(
            F.col("line_no").cast("bigint").alias("line_no"),
            *[C.clean_text(F.col(c).cast("string")).alias(c) for c in cells])
        key = F.col(spec.key)
        keyed = cleaned.filter(key.isNotNull())
        repeated = (keyed.groupBy(spec.key).count().filter(F.col("count") >= 2)
                    .select(spec.key))
        per_version = (keyed.join(repeated, spec.key, "left_semi")
                       .groupBy(*cells)
                       .agg(F.count("*").alias("n"), F.max("line_no").alias("last")))
        per_key = (per_version.groupBy(spec.key)
                   .agg(F.sum("n").alias("lines"), F.count("*").alias("versions"),
                        F.max("last").alias("last_line_no")))
        frames.append(per_key.select(F.lit(export.source).alias("source"),
                                     key.alias("key_value"),
                                     F.col("lines").cast("bigint").alias("lines"),
                                     F.col("versions").cast("bigint").alias("versions"),
                                     F.col("last_line_no").cast("bigint").alias("last_line_no")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_metrics(exports: Sequence[Export], spec: StageSpec,
                  prior_keys: DataFrame | None = None) -> DataFrame:
    """Per file in load order: distinct keys it inserts and distinct keys it updates.

    A key is inserted by the first file that holds it (unless the prior stage already
    had it) and updated by every later file holding it.
    """
    lines = scan_lines(exports, spec, with_seq=True)
    keyed = lines.select(line_key(spec).alias("_key"), "_seq").filter(F.col("_key").isNotNull())
    if prior_keys is not None:
        keyed = keyed.unionByName(prior_keys.select(F.col(spec.key).alias("_key"),
                                                    F.lit(-1).alias("_seq")))
    per_key = keyed.groupBy("_key").agg(F.min("_seq").alias("first"),
                                        F.collect_set("_seq").alias("seqs"))
    per_file = (per_key.select("first", F.explode("seqs").alias("_seq"))
                .filter(F.col("_seq") >= 0)
                .groupBy("_seq")
                .agg(F.count_if(F.col("_seq") == F.col("first")).alias("keys_inserted"),
                     F.count_if(F.col("_seq") != F.col("first")).alias("keys_updated")))
    names = [(e.seq, e.source) for e in exports]
    sources = lines.sparkSession.createDataFrame(names, "_seq int, source string")
    return (sources.join(per_file, "_seq", "left")
            .select("source",
                    F.coalesce("keys_inserted", F.lit(0)).cast("bigint").alias("keys_inserted"),
                    F.coalesce("keys_updated", F.lit(0)).cast("bigint").alias("keys_updated")))


def first_seen(exports: Sequence[Export], spec: StageSpec) -> DataFrame:
    """Per staged key: the file that first brought it, the winning file and line, lines."""
    lines = scan_lines(exports, spec, with_seq=True)
    keyed = lines.select(line_key(spec).alias("_key"), "source", "line_no",
                         F.struct("_seq", "line_no").alias("_order"))
    return (keyed.filter(F.col("_key").isNotNull())
            .groupBy("_key")
            .agg(F.min_by("source", "_order").alias("first_source"),
                 F.max_by(F.struct("source", "line_no"), "_order").alias("w"),
                 F.count("*").alias("lines"))
            .select(F.col("_key").alias(spec.key), "first_source",
                    F.col("w.source").alias("winning_source"),
                    F.col("w.line_no").alias("winning_line_no"),
                    F.col("lines").cast("bigint").alias("lines")))


# -- the stage itself ---------------------------------------------------------------------

def build_stage(exports: Sequence[Export], spec: StageSpec,
                loaded_at: dt.datetime | None = None,
                prior: DataFrame | None = None,
                validate: bool = True,
                columns: Sequence[str] | None = None,
                extra: Sequence[str] = ()) -> DataFrame:
    """The stage after loading `exports` in order onto `prior`, as a lazy DataFrame.

    With `validate`, files from the first one holding a keyed cast reject onwards are
    left out, as their loads would fail; the check runs first, over the key and cast
    columns only.

    `columns` limits the result to a subset of the stage columns (the key is always
    kept). The winning line per key does not depend on the columns carried, and the
    merge cannot be pruned by the optimizer (the winner is one struct), so a consumer
    that needs few columns should name them: the scan and the shuffle then skip the rest.
    """
    lines = scan_lines(exports, spec, with_seq=True)
    if validate:
        lines = lines.filter(F.col("_seq") < first_failing_seq(exports, spec))
    return merge_lines(clean_lines(lines, spec), spec, loaded_at, prior, columns, extra)


def merge_lines(typed: DataFrame, spec: StageSpec, loaded_at: dt.datetime | None = None,
                prior: DataFrame | None = None,
                columns: Sequence[str] | None = None,
                extra: Sequence[str] = ()) -> DataFrame:
    """Upsert cleaned lines (from :func:`clean_lines`) onto `prior`; keyless lines skipped.

    `extra` names internal line columns (such as the unreadable-count flag) carried
    from the winning line; only without `prior`, whose rows do not hold them.
    """
    keep = list(spec.columns) if columns is None else [
        c for c in spec.columns if c == spec.key or c in set(columns)]
    if extra and prior is None:
        keep = keep + list(extra)
    stamp = F.lit(loaded_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    if prior is not None and columns is not None:
        prior = prior.select(*keep, "_ingested_at")
    keyed = typed.filter(F.col(spec.key).isNotNull())
    return upsert_last_wins(keyed, spec.key, keep, stamp, prior)
