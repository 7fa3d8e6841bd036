"""The tree of shared conversation beginnings against a plain one built in memory.

All chat turns in this file are made up for the test.
"""

from __future__ import annotations

import hashlib
import random

from careloom.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, weight string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(rows, ids=()):
    convs = {i: [] for i in ids}
    for conv, turn, role, text in sorted(
            ((c, t, r or "", x or "") for c, t, r, x, *_ in rows if c is not None),
            key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], hashlib.md5(r[3].encode()).digest())):
        convs.setdefault(conv, []).append((role, text))
    members: dict = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for node, convs_here in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.add((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here), len(children),
                 len(leaves), saved, sha(ends)))
    return out


def test_random_conversations_with_shared_beginnings(spark):
    rng = random.Random(3)
    rows = []
    for conv in rng.sample(range(-50, 300_000), 160):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn if rng.random() < 0.97 else None, rng.choice(["user", "assistant", None]),
                         rng.choice(["é", "", None, "ok", "日本 go"]), 7, "x"))
    rows += [(500_000 + i, t, "user", f"copy {t}", 7, "x") for i in range(300) for t in range(3)]
    rows += [rows[0], (None, 1, "user", "no conversation", 7, "x"), (9, 0, "user", "a" * 300_000, 7, "x")]
    ids = [1_000_000, 1_000_001]
    result = conversation_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(rows, ids)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    turnless = conversation_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert [tuple(r) for r in turnless.collect()] == [(3, 0, None, 2, 0, 1, 0, sha("3,4"))]
