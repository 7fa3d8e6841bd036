"""Least-cost repairs against a search of all edits.

All chat turns in this file are made up, and damaged on purpose, for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from careloom.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_turns, symbol_tables
from careloom.llm.digests import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string, cost string, shape long"
PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}


def outcome(shape: str, edits: str) -> tuple[int, str] | None:
    """Cost of some edits, or None if they do not lead to a well-formed conversation."""
    kept, cost, letters = [], 0, iter(shape)
    for edit in edits:
        letter = next(letters) if edit != "I" else "?"
        cost += PRICE[edit] + (5 if letter.isupper() and edit != "D" else 0)
        if edit != "D":
            if letter == "d":
                return None
            kept.append(letter.lower() if edit == "K" else "?")
    system = kept[:1] == ["s"]
    wanted = "s" * system + "ua" * (len(kept) // 2)
    fits = len(wanted) == len(kept) != system and all(k in ("?", w) for k, w in zip(kept, wanted))
    return (cost, edits) if fits or not kept else None


def search(shape: str) -> tuple[int, str]:
    gaps = itertools.product(["", "I", "II"], repeat=len(shape) + 1)
    return min(found for gap in gaps for edits in itertools.product("KRD", repeat=len(shape))
               if (found := outcome(shape, "".join(itertools.chain(*itertools.zip_longest(gap, edits, fillvalue=""))))))


@pytest.mark.parametrize("rules", [[], ["ua", "us", "ĀĀ", "dd"]])
def test_cheapest_edits_against_all_edits(rules):
    tables = symbol_tables(rules)
    rng = random.Random(1)
    shapes = ["", "s", "u", "ua", "sua", "uaua", "dddd"] + ["".join(rng.choices("dsuaxSUAX", k=rng.randint(1, 4))) for _ in range(60)]
    for shape in shapes:
        assert cheapest_edits(shape, rules, tables) == search(shape), shape


def faults(rows):
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = re.sub(r"[ \t-\r]+$", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    return letters, counts


def test_whole_conversations(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 4)):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), rng.choice(["user", "assistant", "system", "tool", None, ""]),
                         rng.choice(["Fine.", "Yes!", "cut off", "", None, " \n", "wait?\t", "é日"]), "x", 1))
    rows += [(999, t, ["user", "assistant"][t % 2], f"Turn {t}.", "x", 1) for t in range(3000)] + [(None, 0, "user", "No id.", "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (5, 7_000)], "conv_id long")
    plans = plan_repairs(turns, ids)
    repaired = repaired_turns(turns, plans)
    texts: dict = {}
    for r in repaired.collect():
        texts.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    hashes = {r.conv_id: r.sha256 for r in joined_sha256(repaired, ["conv_id"], "text", "\n").collect()}

    found = {r.conv_id: r for r in plans.collect()}
    assert set(found) == {r[0] for r in rows} | {7_000}
    assert (found[7_000].cost, found[7_000].audit, found[7_000].gaps) == (0, "", 0)
    assert found[999].audit == "K" * 3000
    for conv in set(found) - {7_000, 999}:
        mine = sorted(((t, r or "", x or "") for c, t, r, x, *_ in rows if c == conv),
                      key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        shape, counts = faults(mine)
        plan = found[conv]
        assert {k: plan[k] for k in counts} == counts
        numbers = {t for t, *_ in mine if t is not None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plan.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(mine))
        assert (plan.cost, plan.audit) == search(shape)
        out = sorted(texts.get(conv, []))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in out))
        assert [t for t, *_ in out] == list(range(len(out)))
        letters = iter(mine)
        expected = [("" if e == "I" else row[2]) for e in plan.audit for row in [next(letters) if e != "I" else None] if e != "D"]
        assert [text for *_, text in out] == expected
        if out:
            assert hashes[conv] == hashlib.sha256("\n".join(expected).encode()).hexdigest()


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(turns)
    assert plans.collect() == [] and repaired_turns(turns, plans).collect() == []
