from __future__ import annotations

import random

import pytest

from careloom.llm.components import components
from careloom.llm.near_dedup import near_duplicates
from tests.llm.corpus import documents, text


def shingles(value, size):
    own = [w.lower() for w in (value or "").encode().split()]
    return {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} or ({tuple(own)} if own else set())


def expected(rows, size, percent):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingles(value, size)) for i, value in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in parent}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    rows = [(500, None), (501, ""), (502, " \n"), (503, "word"), (504, "WORD\n"), (505, "two words"), (506, "x y"), (506, "x y")]
    for base in range(12):
        original = text(rng, rng.choice([8, 40, 200])).split()
        for copy in range(rng.randint(1, 14)):
            edited = list(original)
            for _ in range(rng.randint(0, max(1, len(edited) // 25))):
                edited[rng.randrange(len(edited))] = text(rng, 1).strip()
            rows.append((20 * base + copy, rng.choice([" ", "\n", "  "]).join(edited)))
    rng.shuffle(rows)
    out = near_duplicates(documents(spark, rows), shingle_words=size).collect()
    assert len(out) == len(rows)
    groups = expected(rows, size, 80)
    assert {row.doc_id: row.component_id for row in out} == groups
    values = dict(rows)
    for row in out:
        assert row.n_shingles == len(shingles(values[row.doc_id], size))
        assert row.kept == (row.doc_id == row.component_id)


def test_no_link_is_lost_among_texts_of_one_template(spark):
    """Pairs just above the limit, in a crowd of texts just below it."""
    rng = random.Random(3)

    def changed(words, n):
        words = list(words)
        for place in rng.sample(range(len(words)), n):
            words[place] = f"w{rng.random()}"
        return words

    template = [f"t{k}" for k in range(300)]
    texts = [changed(template, 12) for _ in range(260)]
    texts += [changed(one, 14) for one in texts[:40]]
    rows = [(k, " ".join(one)) for k, one in enumerate(texts)]
    rng.shuffle(rows)
    groups = expected(rows, 2, 80)
    assert len(rows) - 120 < len(set(groups.values())) < len(rows) - 20
    assert {row.doc_id: row.component_id for row in near_duplicates(documents(spark, rows), shingle_words=2).collect()} == groups


def test_rows_without_an_id_and_empty_tables(spark):
    out = near_duplicates(documents(spark, [(None, "one two three"), (7, "one two three"), (None, "alone"), (None, None)])).collect()
    assert sorted((str(row.doc_id), str(row.component_id), row.kept) for row in out) == [
        ("7", "7", True), ("None", "7", False), ("None", "None", True), ("None", "None", True)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(130, 129), (201, 200)]
    found = {row.node: row.component for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 131)}, 200: 200, 201: 200}
