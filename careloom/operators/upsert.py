"""Last-line-wins upsert of keyed lines onto a keyed table.

Lines carry an order ``(_seq, line_no)``: the later file wins, and within a file the
larger line. The winning line replaces the whole row, NULLs included. The first time a
key was seen is kept in ``_ingested_at``: the stamp of its earliest line in that order.

One ``groupBy(key)`` with ``max_by``/``min_by`` does the merge. Both are ordinary
aggregates with a partial (map-side) phase, so a key repeated on many lines is reduced
to one row per task before the shuffle; a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_order"


def order_struct(seq: Column, line_no: Column) -> Column:
    return F.struct(seq.cast("int").alias("seq"), line_no.cast("bigint").alias("line_no"))


def upsert_last_wins(lines: DataFrame, key: str, columns: Sequence[str],
                     stamp: Column, prior: DataFrame | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Merge `lines` (with ``_seq``, ``line_no``, non-NULL `key`) onto `prior`.

    `prior` is an earlier state of the table (`columns` plus ``_ingested_at``); its rows
    rank before every line. `stamp` is the load time given to keys first seen here.
    `within` names columns of `lines` that follow from the key and by which they are shuffled
    already, so that they are not shuffled again; only without `prior`.
    Returns `within`, `columns` and ``_ingested_at``, one row per key.
    """
    incoming = lines.select(
        *within,
        order_struct(F.col("_seq"), F.col("line_no")).alias(ORDER),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
        stamp.cast("timestamp").alias("_stamp"),
    )
    if prior is not None:
        earlier = prior.select(
            order_struct(F.lit(-1), F.lit(0)).alias(ORDER),
            F.struct(*[F.col(c) for c in columns]).alias("_row"),
            F.col("_ingested_at").alias("_stamp"),
        )
        incoming = earlier.unionByName(incoming)
    merged = (incoming.groupBy(*within, F.col(f"_row.{key}").alias("_key"))
              .agg(F.max_by("_row", ORDER).alias("_row"),
                   F.min_by("_stamp", ORDER).alias("_ingested_at")))
    return merged.select(*within, *[F.col(f"_row.{c}").alias(c) for c in columns], "_ingested_at")
