from __future__ import annotations

import random
import re

import pytest

from careloom.llm.decontaminate import find_contamination
from tests.llm.corpus import ODD, documents, text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(LOWER))


def expected(value, items, window):
    own, hit, found = words(value), set(), set()
    for item_id, item in items:
        theirs = words(item)
        size = min(window, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(own) - size + 1) if size else ():
            if tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item_id))
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_matches_every_window_comparison(spark, block_chars):
    rng = random.Random(3)
    items = [(k, text(rng, rng.choice([2, 5, 9, 10, 12, 40]))) for k in range(25)]
    items += [(100, None), (101, ""), (102, "..."), (103, items[4][1]), (104, "word"), (105, "the the the the the the the the the the the the")]
    rows = [*ODD, (70, "the " * 30), (71, items[8][1] + items[9][1]), (72, items[5][1].upper())]
    for k in range(60):
        parts = [text(rng, rng.randint(0, 15))]
        for _ in range(rng.randint(0, 3)):
            item = re.split(r"(?<=\s)", rng.choice(items)[1] or "")
            begin = rng.randint(0, max(0, len(item) - 8))
            parts += ["".join(item[begin:begin + rng.randint(6, 30)]), text(rng, rng.randint(0, 5))]
        rows.append((k, "".join(parts)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = find_contamination(documents(spark, rows), benchmark, keep=["doc_id", "text"], block_chars=block_chars).collect()
    assert len(out) == len(rows)
    some = 0
    for row in out:
        n, hit, found = expected(row.text, items, 10)
        spans = zip(row.contamination.hit_starts, row.contamination.hit_ends)
        assert row.contamination.n_words == n
        assert {k for a, b in spans for k in range(a, b)} == hit
        assert row.contamination.item_ids == found
        some += bool(hit)
    assert some > 20


def test_empty_tables(spark):
    docs, none = documents(spark, [(1, "a b c")]), spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).select("contamination.item_ids").first()[0] == []
    assert find_contamination(documents(spark, []), none).count() == 0
    assert find_contamination(docs.withColumnRenamed("lang", "contamination"), none).columns[-1] == "contamination"
