"""The mix of sources: targets against a plain computation, words taken against targets."""

from __future__ import annotations

import random
import re

import pytest

from careloom.llm.mixing import mix_documents
from careloom.llm.queries import mixed_documents
from tests.llm.corpus import ODD

SCHEMA = "doc_id long, text string, source string, mix string, number long, budget double"


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        if not over:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return targets


def rows_of(rng: random.Random, counts: dict) -> list:
    out = []
    for source, n in counts.items():
        for _ in range(n):
            out.append((len(out), "w " * rng.choice([1, 5, 40, 300]), source, "x", 1, 0.5))
    return out


def check(result, counts=None):
    sources: dict = {}
    for r in result:
        size = len(re.findall(r"[^ \t-\r]+", r.text or ""))
        assert r.mix["size"] == size and r.mix["taken"] == r.mix["copies"] * size <= 2 * size
        sources.setdefault(r.source, []).append(r.mix)
    targets = plain_targets({s: sum(m["size"] for m in mixes) for s, mixes in sources.items()})
    for source, mixes in sources.items():
        assert all(m["target"] == pytest.approx(targets[source]) for m in mixes)
        assert {m["source_size"] for m in mixes} == {sum(m["size"] for m in mixes)}
        longest = max(m["size"] for m in mixes)
        assert abs(sum(m["taken"] for m in mixes) - targets[source]) <= longest / 2 + 1, source


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = rows_of(rng, {"b": 900, "a": 40, "é": 300, None: 120, "Z": 3, "": 1, "日本": 250})
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mix_documents(docs).collect()
    assert len(first) == len(rows) and first[0].number == 1 and first[0].budget == 0.5
    check(first)
    again = mix_documents(docs.repartition(5)).collect()
    assert {r.doc_id: r.mix for r in first} == {r.doc_id: r.mix for r in again}


def test_a_source_with_many_short_documents_is_met_closely(spark):
    rows = rows_of(random.Random(6), {"a": 3000, "b": 3000})
    mixes = [r.mix for r in mix_documents(spark.createDataFrame(rows, SCHEMA), weights=(3, 1), share=1.0).collect() if r.source == "b"]
    assert abs(sum(m["taken"] for m in mixes) - mixes[0]["target"]) < 0.001 * mixes[0]["source_size"]


def test_a_larger_share_takes_all_that_a_smaller_one_takes(spark):
    docs = spark.createDataFrame(rows_of(random.Random(7), {"a": 500, "b": 500}), SCHEMA)
    small, large = ({r.doc_id: r.mix["copies"] for r in mix_documents(docs, share=s).collect()} for s in (0.3, 0.9))
    assert all(small[i] <= large[i] for i in small) and small != large


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, t, "s", None, None, None) for i, t in ODD]
    result = mix_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    assert all(r.mix["taken"] == 0 for r in result if not (r.text or "").strip())
    assert mix_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    assert all(r.mix["target"] == 0 for r in mix_documents(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).collect())


def test_the_query_covers_every_document(spark, odd):
    result = mixed_documents(spark, odd)
    assert result.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert result.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
