from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from careloom.llm import causal_model
from careloom.llm.attention_training import learn_model, open_texts
from careloom.llm.lm_scoring import score_texts
from careloom.llm.subwords import tokenizer_folder
from tests.llm.corpus import ODD, documents, text


def tokens(value):
    return [*(w.lower() for w in (value or "").encode().split()), "end"]


@pytest.mark.parametrize("frequent", [2_000_000, 40])
def test_scores_follow_the_counts(spark, frequent):
    rng = random.Random(6)
    rows = [*ODD, *((k, text(rng, rng.choice([1, 30, 200]))) for k in range(80))]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(token for i, value in rows if not held[i] for token in tokens(value))
    total, distinct = sum(counts.values()), len(counts)
    out = score_texts(documents(spark, rows), frequent=frequent).collect()
    assert len(out) == len(rows)
    values = dict(rows)
    for row in out:
        own = tokens(values[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(own), total)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own), rel_tol=1e-9)
        assert row.score < 0


def test_no_documents(spark):
    assert score_texts(documents(spark, [])).count() == 0


def test_attention_learns_to_predict_and_windows_score_each_id_once():
    rng = np.random.default_rng(0)
    cycles = [np.arange(10) + 100, np.arange(7) * 3 + 500]   # two made-up languages

    def sample(n):
        cycle = cycles[rng.integers(2)]
        return cycle[(np.arange(n) + rng.integers(len(cycle))) % len(cycle)]

    def laid(texts):
        opened = [np.append(causal_model.BOUNDARY, one) for one in texts]
        return np.concatenate(opened), np.cumsum([0, *map(len, opened)])

    pairs, windows = causal_model.observe(*laid([sample(int(rng.integers(40, 200))) for _ in range(300)]), rng, every=1)
    pairs, n = np.unique(pairs, return_counts=True)
    before, after = np.divmod(pairs, causal_model.VOCABULARY)
    of = causal_model.classes(pairs, n)
    after_class = np.zeros((causal_model.MIXTURE - 1, causal_model.VOCABULARY))
    np.add.at(after_class, (of[before], after), n)
    model = causal_model.initial_model(of, after_class, np.bincount(before, n, causal_model.VOCABULARY), pairs, n)
    every_id = np.arange(causal_model.VOCABULARY)
    assert np.allclose(model.chances(np.full_like(every_id, 101), every_id).sum(axis=0), 1, atol=1e-3)
    untrained = model.weights
    model.weights = causal_model.fit(model, [windows] * 5, steps=len(windows) // 25)
    held = [np.append(causal_model.BOUNDARY, sample(n)) for n in (0, 1, 31, 32, 33, 300)]
    ids, bounds = np.concatenate(held), np.cumsum([0, *map(len, held)])
    together = model.log_probabilities(ids, bounds)
    alone = np.concatenate([model.log_probabilities(one, np.array([0, len(one)])) for one in held])
    assert np.allclose(together, alone, atol=1e-4)
    assert (together < 0).all()
    assert together[-200:-1].mean() > -0.2   # each id but the last follows from the one before it
    model.weights, model.tables = untrained, {}
    assert together.sum() > model.log_probabilities(ids, bounds).sum()


@pytest.mark.parametrize("size", [1, 30])   # the larger queries have products whose powers no float holds
def test_attention_is_a_softmax_over_the_places_before(size):
    rng = np.random.default_rng(0)
    queries = (rng.normal(size=(4, causal_model.STRIDE, causal_model.WIDTH)) * size).astype(np.float32)
    keys = rng.normal(size=(4, causal_model.CONTEXT, causal_model.WIDTH)).astype(np.float32)
    weight = causal_model.attention(queries.copy(), keys, np.array([2]))
    weight /= causal_model.total(weight)
    for window in range(4):
        for place in range(causal_model.STRIDE):
            seen = slice(causal_model.STRIDE if window == 2 else 0, causal_model.STRIDE + place + 1)
            product = keys[window, seen].astype(float) @ queries[window, place]
            expected = np.zeros(causal_model.CONTEXT)
            expected[seen] = np.exp(product - product.max()) / np.exp(product - product.max()).sum()
            np.testing.assert_allclose(weight[window, place], expected, atol=1e-4)


def test_attention_is_trained_on_every_window(spark, monkeypatch):
    trained = []
    count = DataFrame.count
    monkeypatch.setattr(DataFrame, "count", lambda frame: trained.append(count(frame)) or trained[-1])
    folder = tokenizer_folder()
    texts = [text(random.Random(k), 100 + k) for k in range(20)]
    learn_model(spark.createDataFrame([(one,) for one in texts], "text string"), folder)
    ids, bounds = open_texts(pa.array(texts), folder)
    assert sum(trained) == len(causal_model.windows(bounds)[0])


def test_attention_model_beats_counts_of_pairs(spark, sf001):
    """Both learn from all training documents and predict the subwords of held-out ones."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    train, held = docs.where("crc32(text) % 5 != 1"), docs.where("crc32(text) % 5 = 1")
    folder = tokenizer_folder()
    model = learn_model(train, folder)
    ids, bounds = open_texts(held.toArrow()["text"].combine_chunks(), folder)
    loss = -model.log_probabilities(ids, bounds).mean()

    known, known_bounds = open_texts(train.toArrow()["text"].combine_chunks(), folder)

    def pairs_of(ids, bounds):
        after = np.append(ids[1:], causal_model.BOUNDARY)
        after[bounds[1:] - 1] = causal_model.BOUNDARY
        return ids, after

    before, after = pairs_of(known, known_bounds)
    size = causal_model.VOCABULARY
    single = (np.bincount(after, minlength=size) + 0.5) / (len(after) + 0.5 * size)
    seen = Counter((before * size + after).tolist())
    opened = np.bincount(before, minlength=size)
    before, after = pairs_of(ids, bounds)
    n = np.array([seen[pair] for pair in (before * size + after).tolist()])
    plain = min(-np.log((n + k * single[after]) / (opened[before] + k)).mean() for k in (1, 5, 20, 100))
    assert loss < plain, (loss, plain)


def test_a_row_makes_up_for_the_steps_it_missed():
    rng, every = np.random.default_rng(0), np.arange(2)
    slopes = rng.normal(1, 0.3, (400, 2, 1)).astype(np.float32)
    slopes[:, 1][np.arange(400) % 10 > 0] = 0
    each, some = (causal_model._Rows(np.zeros((2, 1), dtype=np.float32), 0.01, 400) for _ in range(2))
    for step, slope in enumerate(slopes, 1):
        each.upto(step - 1, every)
        each.move(step, every, slope)
        own = np.flatnonzero(slope[:, 0])
        some.upto(step - 1, own)
        some.move(step, own, slope[own])
    assert some.last.tolist() == [400, 391]
    np.testing.assert_allclose(some.upto(400, every), each.values, rtol=0.03)
