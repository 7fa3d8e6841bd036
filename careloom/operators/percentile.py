"""Exact continuous percentiles of an integer column without gathering the values.

``percentile_cont`` interpolates between the values at ranks ``floor(p (n-1))`` and
``ceil(p (n-1))``. A one-task exact percentile would hold every distinct value in one
buffer; instead each rank is found by histogram refinement (a radix select):

1. count, minimum and maximum in one aggregation;
2. split the current value range of each wanted rank into at most `buckets` equal-width
   buckets and count values per bucket, for all wanted ranks in one aggregation with
   map-side combining. Only the small histograms (at most `buckets` rows per range) come
   back to the driver;
3. keep the bucket holding the rank and repeat until the bucket is one value wide.

Each round divides the range by `buckets`, so microsecond durations spanning days
resolve in three rounds whatever the row count or skew. The input is written out once so
rounds reread a single column instead of recomputing its lineage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.sources.scratch import materialize

DEFAULT_BUCKETS = 16384


@dataclass
class _Search:
    lo: int          # smallest value the rank can hold
    hi: int          # largest value the rank can hold
    below: int       # number of values smaller than lo


def _rank_positions(n: int, probs: Sequence[float]) -> list[tuple[float, int, int]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        out.append((pos, math.floor(pos), math.ceil(pos)))
    return out


@dataclass
class Percentiles:
    """Result of :func:`exact_percentiles`."""

    n: int                        # number of non-NULL values
    values: list[float | None]    # one percentile per requested p, NULL when n is 0
    frame: DataFrame              # the materialised single column ``v``, for further aggregates


def exact_percentiles(values: DataFrame, column: str, probs: Sequence[float],
                      buckets: int = DEFAULT_BUCKETS, stored: bool = False) -> Percentiles:
    """Exact continuous percentiles at `probs` of the non-NULL values of `column`.

    `column` must be integral (counts, microseconds). `stored` says that `values` reads a
    table as it is, which each round may then do anew.
    """
    v = F.col(column).cast("long")
    single = values.select(v.alias("v")).filter(F.col("v").isNotNull())
    if not stored:
        single = materialize(single, "percentile-values")
    stats = single.agg(F.count("*").alias("n"), F.min("v").alias("lo"),
                       F.max("v").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return Percentiles(0, [None] * len(probs), single)
    positions = _rank_positions(n, probs)
    ranks = sorted({r for _, a, b in positions for r in (a, b)})
    searches = {r: _Search(stats["lo"], stats["hi"], 0) for r in ranks}
    found: dict[int, int] = {}
    for r, s in searches.items():
        if s.lo == s.hi:
            found[r] = s.lo
    while len(found) < len(ranks):
        open_ranges = sorted({(s.lo, s.hi, s.below) for r, s in searches.items()
                              if r not in found})
        widths = [max(1, -(-(hi - lo + 1) // buckets)) for lo, hi, _ in open_ranges]
        def bucket(lo: int, w: int):
            # Exact integer division: subtract the remainder, then divide a multiple of w.
            offset = F.col("v") - F.lit(lo)
            return ((offset - F.pmod(offset, F.lit(w))) / F.lit(w)).cast("long")

        cells = F.array(*[
            F.when(F.col("v").between(lo, hi),
                   F.struct(F.lit(i).alias("i"), bucket(lo, w).alias("b")))
            for i, ((lo, hi, _), w) in enumerate(zip(open_ranges, widths))])
        hist = (single.select(F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
                .groupBy("c.i", "c.b").count().collect())
        per_range: dict[int, list[tuple[int, int]]] = {}
        for row in hist:
            per_range.setdefault(row["i"], []).append((row["b"], row["count"]))
        for i, (lo, hi, below) in enumerate(open_ranges):
            counts = sorted(per_range.get(i, []))
            w = widths[i]
            for r, s in searches.items():
                if r in found or (s.lo, s.hi, s.below) != (lo, hi, below):
                    continue
                seen = below
                for b, c in counts:
                    if seen + c > r:
                        new_lo = lo + b * w
                        searches[r] = _Search(new_lo, min(hi, new_lo + w - 1), seen)
                        break
                    seen += c
                else:
                    raise RuntimeError(f"rank {r} not inside its value range; input changed")
                s2 = searches[r]
                if s2.lo == s2.hi:
                    found[r] = s2.lo
    results: list[float | None] = []
    for pos, a, b in positions:
        va, vb = found[a], found[b]
        results.append(float(va) + (pos - a) * float(vb - va))
    return Percentiles(n, results, single)
