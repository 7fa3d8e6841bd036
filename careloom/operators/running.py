"""Running totals within groups of any size.

As in :mod:`careloom.operators.overlap`, a group is cut into chunks of time: a window gives the
total of the earlier rows of a row's own chunk, and a second one, over one row per chunk, the
total of the earlier chunks. No task sorts all rows of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions.timecalc import MICROS_PER_HOUR


def with_prior_total(rows: DataFrame, group: Sequence[str], value: str, start: str, tie: str,
                     chunk_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """`rows` plus ``prior_total``: the sum of `value` over the group's earlier rows, 0 for the first.

    Rows are ordered by the instant `start`, then `tie`; the columns of `group` aren't NULL.
    """
    keys = [*group, "_chunk"]
    chunked = rows.withColumn("_chunk", F.floor(F.unix_micros(start) / F.lit(chunk_micros)))
    in_chunk = Window.partitionBy(*keys).orderBy(start, tie).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunked.groupBy(*keys).agg(F.sum(value).alias("_total")).select(*keys, F.sum("_total").over(earlier).alias("_carried"))
    local = chunked.withColumn("_local", F.sum(value).over(in_chunk))
    return local.join(carried, keys, "left").withColumn(
        "prior_total", F.coalesce("_local", F.lit(0)) + F.coalesce("_carried", F.lit(0))).drop("_chunk", "_local", "_carried")
