from __future__ import annotations

import random
from collections import Counter

from careloom.llm.repeated_bytes import remove_repeats
from tests.llm.corpus import ODD, documents, text


def expected(values, length):
    data = [(value or "").encode() for value in values]
    count = Counter(one[k:k + length] for one in data for k in range(len(one) - length + 1))
    for one in data:
        gone = set()
        for k in range(len(one) - length + 1):
            if count[one[k:k + length]] > 1:
                gone |= set(range(k, k + length))
        yield len(one), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(one) if k not in gone)


def test_removes_what_a_search_of_all_strings_finds(spark):
    rng = random.Random(7)
    passages = [text(rng, 40) for _ in range(6)]
    rows = [(i, value if i != 9006 else "a" * 300) for i, value in ODD]
    rows += [(1, "abc" * 60), (2, passages[0]), (3, passages[0]), (4, passages[0] + "x")]
    for k in range(10, 60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            begin = rng.randint(0, 100)
            parts += [text(rng, rng.randint(0, 10)), passage[begin:begin + rng.randint(20, 200)]]
        rows.append((k, "".join(parts)))
    found = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in remove_repeats(documents(spark, rows), 40).collect())
    assert found == sorted((str(i), *row) for (i, _), row in zip(rows, expected([v for _, v in rows], 40)))
    assert sum(row[2] > 0 for row in found) > 30


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
