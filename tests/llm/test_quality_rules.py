from __future__ import annotations

import random
from collections import Counter

import numpy as np

from careloom.llm import quality_rules as rules
from tests.llm.corpus import ODD, documents, text


def expected(value):
    value = value or ""
    own = value.encode().split()
    windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
    count = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if count[window] > 1 for j in range(3)}
    lines = [line for line in value.split("\n") if line.encode().split()]
    return [len(own), sum(len(w.decode()) for w in own), sum(value.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered)]


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    rows = [*ODD, (1, "a b c a b c a"), (2, "x\nx\n x\nx\r\n\nx"), (3, "#a* $ <b>|")]
    for k in range(10, 60):
        lines = [text(rng, rng.randint(1, 6)) for _ in range(5)]
        rows.append((k, "".join(rng.choice(lines) + rng.choice(["\n", "#", " & "]) for _ in range(20))))
    out = rules.measure(documents(spark, rows)).collect()
    assert len(out) == len(rows)
    for row in out:
        assert [row[name] for name in rules.MEASURES] == expected(row.text), row.doc_id


def test_chosen_cutoff_is_certified_and_useful():
    good, bad = np.zeros(rules.STEPS + 1, dtype=int), np.zeros(rules.STEPS + 1, dtype=int)
    good[10], good[200], bad[10], bad[200], bad[400] = 5000, 20, 100, 50, 50
    assert rules.choose_cutoff(good, bad, 0.01, 0.001) == 200       # 20 of 5,020 good ones
    assert rules.choose_cutoff(good, bad, 0.004, 0.001) == 400      # now only those above the good ones
    assert rules.choose_cutoff(good // 100, bad, 0.01, 0.001) is None  # too few labels to show anything
    assert rules.choose_cutoff(good, bad * 0, 0.01, 0.001) is None


def test_binomial_tail():
    assert abs(rules.at_most(2, 10, 0.3) - 0.3827827864) < 1e-9
    assert abs(rules.at_most(10, 10, 0.3) - 1) < 1e-9


def test_false_rejections_stay_below_the_limit(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(1500):
        good = k % 3 > 0
        value = " ".join(text(rng, 1).strip() + ("###" if not good and rng.random() < 0.5 else "") for _ in range(60))
        rows.append((k, value))
        labels.append((k, int(good)))
    measured = rules.measure(documents(spark, rows))
    table = spark.createDataFrame(labels + [(None, 1), (0, None), (9999, 1)], "doc_id long, quality int")
    judged = {row.doc_id: row.kept for row in rules.judge(measured, rules.learn_cutoffs(measured, table, limit=0.02)).collect()}
    assert sum(not judged[k] for k, good in labels if good) <= 0.02 * 1000
    assert sum(not judged[k] for k, good in labels if not good) > 450
    assert len(judged) == 1500


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    measured = rules.measure(documents(spark, [(1, "a b " * 40), (2, text(random.Random(1), 80)), (3, None)]))
    judged = {row.doc_id: (row.base_failed, row.kept) for row in rules.judge(measured, rules.learn_cutoffs(measured, none)).collect()}
    assert judged == {1: (True, False), 2: (False, True), 3: (True, False)}
    assert rules.judge(rules.measure(documents(spark, [])), rules.learn_cutoffs(measured, none)).count() == 0
