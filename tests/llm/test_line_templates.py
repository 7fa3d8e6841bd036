from __future__ import annotations

import random

from careloom.llm import line_templates
from careloom.llm.line_templates import drop_boilerplate
from tests.llm.corpus import ODD, documents, text


def line(rng, words=9):
    return " ".join(text(rng, 1).strip() for _ in range(words))


def test_recurring_templates_go_and_the_rest_stays(spark):
    rng = random.Random(8)
    passage, rows, banners = line(rng, 60), [], {}
    for k in range(60):
        own = [line(rng, rng.randint(5, 30)) for _ in range(6)]
        banner = {f"Printed on page {k} of {rng.randint(60, 99)} by user{k}", "\tAll  rights reserved. "}
        banner |= {passage} if k % 4 == 0 else set()
        # A field that varies without digits.
        banner.add(f"This site is run by {line(rng, 1)} and its many good friends")
        both = own + sorted(banner)
        rng.shuffle(both)
        rows.append((k, "\n".join(both)))
        banners[k] = banner
    near = [line(rng, 12) for _ in range(20)]
    for k in range(100, 140):
        copy = list(near)
        copy[rng.randrange(20)] = line(rng, 12)
        rows.append((k, "\n".join(copy)))
    rows += [(k, "one text\ncopied whole") for k in range(200, 230)]
    out = drop_boilerplate(documents(spark, rows + ODD)).collect()
    assert len(out) == len(rows) + len(ODD)
    before = dict(rows + ODD)
    for row in out:
        lines = (before[row.doc_id] or "").split("\n")
        dropped = {lines[k] for k in row.dropped_lines}
        assert dropped == banners.get(row.doc_id, set()), row.doc_id
        kept = [one for k, one in enumerate(lines) if k not in row.dropped_lines]
        assert row.text == (None if before[row.doc_id] is None else "\n".join(kept))


def test_notices_of_several_lines_go_wherever_they_stand(spark):
    rng = random.Random(10)
    notice, ending = [line(rng, 8) for _ in range(4)], line(rng, 7)
    rows = []
    for k in range(30):
        own = [line(rng, 25) for _ in range(6)]
        place = rng.choice([0, 3, 6])
        rows.append((k, "\n".join([*own[:place], *notice[:2], "", *notice[2:], *own[place:], ending])))
    # Many near copies of one text that holds the notice, too.
    copied = [line(rng, 12) for _ in range(30)]
    for k in range(100, 400):
        copy = list(copied)
        copy[rng.randrange(30)] = line(rng, 12)
        rows.append((k, "\n".join([*copy[:10], *notice, *copy[10:], ending])))
    before = dict(rows)
    for row in drop_boilerplate(documents(spark, rows)).collect():
        lines = before[row.doc_id].split("\n")
        assert [lines[k] for k in row.dropped_lines] == [*notice, ending], row.doc_id


def test_long_passages_go_from_two_unrelated_texts_on(spark):
    rng = random.Random(11)
    passages = [line(rng, 55) for _ in range(12)]
    rows, shared = [], {}
    for k in range(24):
        own = [line(rng, 20) for _ in range(10)]
        own.insert(rng.randrange(10), passages[k // 2])
        rows.append((k, "\n".join(own)))
        shared[k] = {passages[k // 2]}
    # Near copies and parts of one text share long lines too; a short line in two texts is chance.
    for k in range(100, 130, 3):
        whole = [line(rng, 50) for _ in range(6)]
        edited = [" ".join(w if rng.random() > 0.1 else line(rng, 1) for w in one.split()) for one in whole[:3]] + whole[3:]
        rows += [(k, "\n".join(whole)), (k + 1, "\n".join(edited)), (k + 2, "\n".join(whole[:3]))]
    short = line(rng, 6)
    rows += [(k, "\n".join([line(rng, 40), short, line(rng, 40)])) for k in (200, 201)]
    before = dict(rows)
    for row in drop_boilerplate(documents(spark, rows)).collect():
        lines = before[row.doc_id].split("\n")
        assert {lines[k] for k in row.dropped_lines} == shared.get(row.doc_id, set()), row.doc_id


def test_notices_that_share_a_leaf_have_templates_of_their_own(spark):
    rng = random.Random(12)
    rows, notices = [], {}
    for k in range(60):
        # Both notices have nine tokens and begin alike, as do many ordinary lines.
        name = line(rng, 1)
        notice = f"All the texts {name} wrote are free to copy" if k % 2 else f"All the texts here belong to {name} and friends"
        own = [f"All the texts {line(rng, 6)}" for _ in range(8)]
        own.insert(rng.randrange(8), notice)
        rows.append((k, "\n".join(own)))
        notices[k] = notice
    before = dict(rows)
    for row in drop_boilerplate(documents(spark, rows)).collect():
        lines = before[row.doc_id].split("\n")
        assert [lines[k] for k in row.dropped_lines] == [notices[row.doc_id]], row.doc_id


def test_leaves_that_share_a_cell_keep_their_own_lines(spark, monkeypatch):
    rng = random.Random(13)
    notice = "Printed by the friends of this site"
    rows = [(k, "\n".join([*(line(rng, 20) for _ in range(9)), notice])) for k in range(40)]
    monkeypatch.setattr(line_templates, "CELLS", 1)
    for row in drop_boilerplate(documents(spark, rows)).collect():
        assert row.dropped_lines == [9], row.doc_id


def test_no_documents_and_clashing_columns(spark):
    assert drop_boilerplate(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, "a\nb")]).withColumnsRenamed({"lang": "dropped_lines", "source": "size"})
    out = drop_boilerplate(docs)
    assert out.columns == ["doc_id", "text", "size", "n_chars", "dropped_lines"]
    assert out.first().size == "src0"


def test_only_texts_with_shared_lines_are_compared_by_their_words(spark):
    rng = random.Random(14)
    docs = documents(spark, [(k, line(rng, 30)) for k in range(200)])
    wanted = docs.where("doc_id < 5").selectExpr("xxhash64(text) AS doc")
    sketched = {row.doc for row in line_templates._sketches(docs, "text", wanted).collect()}
    assert {row.doc for row in wanted.collect()} <= sketched and len(sketched) < 20
