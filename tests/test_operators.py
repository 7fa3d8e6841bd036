"""Operators against brute-force answers, including a key that holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from careloom.operators.percentile import exact_percentiles
from careloom.operators.running import with_prior_total
from careloom.operators.upsert import upsert_last_wins


def _cont_percentile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_percentiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [rng.randint(-10 ** 11, 10 ** 11) for _ in range(3000)]
    values += [42] * 1500          # one value holding a third of the rows
    values += [rng.randint(0, 50) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    probs = [0.0, 0.1, 0.5, 0.9, 0.999, 1.0]
    result = exact_percentiles(df, "v", probs, buckets=64)
    assert result.n == len(values)
    for p, got in zip(probs, result.values):
        assert got == pytest.approx(_cont_percentile(values, p), rel=1e-12, abs=1e-6)


def test_exact_percentiles_edge_cases(spark):
    empty = spark.createDataFrame([], "v long")
    assert exact_percentiles(empty, "v", [0.5]).values == [None]
    one = spark.createDataFrame([(7,), (None,)], "v long")
    assert exact_percentiles(one, "v", [0.1, 0.9]).values == [7.0, 7.0]


def test_upsert_with_a_hot_key(spark):
    rng = random.Random(5)
    lines = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 500)}"
        lines.append((key, rng.randint(0, 1), i, f"v{i}"))
    df = spark.createDataFrame(lines, "k string, _seq int, line_no long, v string").repartition(5)
    merged = {r.k: r.v for r in upsert_last_wins(df, "k", ["k", "v"], F.lit(dt.datetime(2024, 1, 1)))
              .collect()}
    expected = {}
    for k, seq, line, v in sorted(lines, key=lambda x: (x[1], x[2])):
        expected[k] = v
    assert merged == expected


def _rank_bounds(values, p, e):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = max(0, math.floor((p - e) * (n - 1)))
    hi = min(n - 1, math.ceil((p + e) * (n - 1)))
    return v[lo], v[hi]


def test_approximate_percentiles_respect_rank_bounds(spark, sf001):
    from careloom import jobs
    from careloom.plans.caredata import CareData
    from careloom.plans import marts as M

    visits = CareData.from_folder(spark, sf001).visits
    measured = M.with_measures(visits)
    band = [r[0] for r in measured.filter(
        F.col("actual_mins").between(6, 960)).select("actual_mins").collect()]
    row = jobs.duration_stats_approx(spark, sf001).first()
    for p, got in ((0.5, row.p50_mins), (0.9, row.p90_mins)):
        lo, hi = _rank_bounds(band, p, 0.01)
        assert lo - 1e-9 <= got <= hi + 1e-9
    assert row.avg_mins == pytest.approx(float(np.mean(band)), rel=1e-9)

    positive = [r[0] for r in measured.filter(F.col("actual_mins") > 0)
                .select("actual_mins").collect()]
    out = jobs.duration_outliers_approx(spark, sf001).collect()
    q1, q3 = out[0].q1, out[0].q3
    for p, got in ((0.1, q1), (0.9, q3)):
        lo, hi = _rank_bounds(positive, p, 0.005)
        assert lo - 1e-9 <= got <= hi + 1e-9
    iqr = q3 - q1
    expected = sum(1 for v in positive if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)
    assert len(out) == expected

    exact = {r.caregiver_id: r for r in jobs.documentation_consistency(spark, sf001).collect()}
    approx = jobs.documentation_median_approx(spark, sf001).collect()
    chars = {}
    for r in measured.filter(F.col("in_at").isNotNull() & F.col("out_at").isNotNull()
                             & F.col("comment_chars").isNotNull()).select(
            "caregiver_id", "comment_chars").collect():
        chars.setdefault(r.caregiver_id, []).append(r.comment_chars)
    for r in approx:
        e = exact[r.caregiver_id]
        assert (r.completed, r.detailed, r.detailed_rate) == (e.completed, e.detailed, e.detailed_rate)
        if r.caregiver_id not in chars:
            assert r.median_chars is None
            continue
        lo, hi = _rank_bounds(chars[r.caregiver_id], 0.5, 0.01)
        assert lo <= r.median_chars <= hi


def test_prior_total_matches_running_sum(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice(["hot", "hot", "cold", "rare"]), start + dt.timedelta(minutes=rng.randint(0, 3000)), f"r{i:04d}", rng.randint(-50, 90))
            for i in range(600)]
    got = with_prior_total(spark.createDataFrame(rows, "who string, at timestamp, id string, n long"), ["who"], "n", "at", "id").collect()
    totals, expected = {}, {}
    for who, _, name, n in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[name] = totals.get(who, 0)
        totals[who] = expected[name] + n
    assert {r.id: r.prior_total for r in got} == expected
