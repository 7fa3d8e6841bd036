from __future__ import annotations

import random
import re
import time

from careloom.llm.language_id import identify_languages, visible_text
from tests.llm.corpus import documents

# Made-up languages with their own syllables.
TONGUES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ein", "ü"], "cc": ["que", "eau", "oi", "é"]}


def speak(rng, language, words):
    return " ".join("".join(rng.choice(TONGUES[language]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_text_markup_and_address_settle_the_language(spark):
    rng = random.Random(2)
    labelled = documents(spark, [(k, speak(rng, list(TONGUES)[k % 3], 50)) for k in range(90)]).selectExpr(
        "text", "array('aa', 'bb', 'cc')[int(doc_id % 3)] AS lang")
    pages, truth = [], {}
    for k in range(300):
        language = list(TONGUES)[k % 3]
        truth[k] = language
        declared = language if k % 5 else "aa"      # one in five keeps its template's default
        pages.append((k, f"https://www.{language}{k % 4}.example.{language}/p", f"<html lang='{declared}'><script>ka ka ka</script><p>{speak(rng, language, 12)}"))
    pages += [(300, "http://bb1.example.bb/", "<html><p>12"), (301, None, "<html lang=cc>"), (302, "http://www.cc1.example.cc", None),
              (303, None, None), (304, "no address", ""), (304, "no address", "")]
    found = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled)
    rows = {row.page_id: row for row in found.collect()}
    assert found.count() == len(pages)
    assert all(rows[k].lang == language for k, language in truth.items())
    assert rows[300].lang == "bb" and rows[301].lang == "cc" and rows[302].lang == "cc" and rows[303].lang in TONGUES
    assert all(0 < row.confidence <= 1 for row in rows.values())


def test_without_labels_or_pages(spark):
    page = spark.createDataFrame([(1, "http://a.b", "x")], "page_id long, url string, html string")
    labelled = documents(spark, [(1, "some text")])
    assert identify_languages(page, labelled.limit(0)).first().lang is None
    assert identify_languages(page.limit(0), labelled).count() == 0


def test_visible_text():
    assert visible_text("<p>a &amp; b<style>x{}</style><!-- c --></p>").split() == ["a", "&", "b"]
    assert visible_text(None) == ""


def test_visible_text_equals_a_plain_pattern():
    rng = random.Random(4)
    hidden = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
    parts = ["<", ">", "<script>", "</SCRIPT >", "<style", "</style>", "<scripts>", "<!--", "-->", "<!-->", "a", " ", "\n", "</", "<noscript x>", "</noscript>"]
    for _ in range(3000):
        page = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert visible_text(page) == hidden.sub(" ", page), page


def test_long_pages_without_closing_tags_take_no_longer():
    begun = time.monotonic()
    for part in ("<", "<script ", "<!-- ", "<style><", "</script"):
        visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - begun < 20


def test_more_than_a_hundred_languages(spark):
    """Each made-up language has its own letters."""
    names = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(120)]
    words = {name: "".join(chr(0x4E00 + 40 * k + j) for j in range(12)) for k, name in enumerate(names)}
    labelled = spark.createDataFrame([(name, words[name] * 3) for name in names], "lang string, text string")
    pages = spark.createDataFrame([(k, "http://a.example", f"<p>{words[name] * 2}") for k, name in enumerate(names)], "page_id long, url string, html string")
    assert {row.page_id: row.lang for row in identify_languages(pages, labelled).collect()} == dict(enumerate(names))
