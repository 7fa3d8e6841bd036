"""Language of web pages from their text, their markup and their address.

The text is the main evidence: how likely are its letter triples in each language? Short or
mixed pages leave doubt, which other evidence settles by Bayes' rule:

* the language that the markup declares, as far as declarations proved right on pages of
  that language;
* how common each language is on the page's host. Hosts with few pages lean on what is
  common under their address suffix, and suffixes on the whole crawl.

These shares come from grouped counts of what the text alone says, without the page itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.scratch import materialize
from careloom.llm.words import small_batches, text_bytes

BUCKETS = 1 << 14
# Overlapping triples repeat each other's evidence; each counts this much.
WEIGHT = 0.2
# Pages that a host or suffix needs to outweigh the level above it.
PRIOR_PAGES = 5.0

_OPENING = re.compile(r"(?i)<(?:(script|style|noscript)\b|(!--))?")
_CLOSING = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript")} | {"!--": re.compile("-->"), "": re.compile(">")}


def triples(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every three neighbouring bytes of each text, and the text; digits and signs are blanks."""
    data, offsets = text_bytes(column)
    letters = data | 0x20
    letters = np.where((letters >= 0x61) & (letters <= 0x7A) | (data >= 0x80), np.where(data < 0x80, letters, data), 0x20).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761) >> np.uint32(18)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (owner[:-2] == owner[2:]) & ((letters[:-2] != 0x20) | (letters[1:-1] != 0x20))
    return code[inside].astype(np.int64), owner[:-2][inside]


def _count(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * BUCKETS, dtype=np.int64)
    place = {language: k for k, language in enumerate(languages)}
    for batch in small_batches(batches, "text"):
        codes, owner = triples(batch.column("text"))
        of = np.array([place[language] for language in batch.column("lang").to_pylist()], dtype=np.int64)
        counts += np.bincount(of[owner] * BUCKETS + codes, minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["cell", "n"])


def visible_text(page: str | None) -> str:
    """The text of a page without tags, scripts, styles and comments.

    An opening without its end is a tag, or text if no ``>`` follows. The search for an end that
    isn't there is made once, so the time grows with the length of the page alone.
    """
    page, parts, at, missing = page or "", [], 0, set()
    while opening := _OPENING.search(page, at):
        for kind in ((opening[1] or opening[2] or "").lower(), ""):
            closing = None if kind in missing else _CLOSING[kind].search(page, opening.end() if kind else opening.start())
            if closing:
                break
            missing.add(kind)
        else:
            break
        parts.append(page[at:opening.start()])
        at = closing.end()
    return html.unescape(" ".join([*parts, page[at:]]))


def _read(batches: Iterator[pa.RecordBatch], logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html", size=2_000_000, rows=64):
        codes, owner = triples(pa.array([visible_text(page) for page in batch.column("html").to_pylist()], pa.string()))
        n, languages = batch.num_rows, logs.shape[1]
        seen = np.bincount(owner * BUCKETS + codes, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
        evidence = (seen @ logs * WEIGHT).astype(np.float64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * languages, pa.int32()), pa.array(evidence.ravel()))
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(batch.num_columns - 1)), lists],
                                         names=[*batch.schema.names[:-1], "text_evidence"])


def _best(scores: Column, languages: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(scores, F.array_max(scores)).cast("int"))


def identify_languages(pages: DataFrame, labelled: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Identify the language of every page.

    `pages` has ``url`` and ``html``, `labelled` texts (``text``) with their language
    (``lang``); every language is learned, from all its texts, and takes about
    200 KB of each task's memory. Returns the id column, ``host``, ``declared`` (the markup's language), ``text_lang``
    (what the text alone says), ``lang`` and its probability ``confidence``.

    A page without text, address or declaration is judged by the rest, and one with nothing
    gets the most common language. Repeated pages count as often as they occur. Without
    labelled texts the language is NULL.
    """
    languages = sorted(row.lang for row in labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang").distinct().collect())
    url = F.lower("url")
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<(?:html|body)\b[^<>]*?\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    known = pages.select(F.col(id_column).alias("id"), F.coalesce(host, F.lit("")).alias("host"), declared.alias("declared"), "html")
    if not languages:
        return known.select(F.col("id").alias(id_column), "host", "declared", F.lit(None).cast("string").alias("text_lang"),
                            F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"))

    cells = labelled.where(F.col("lang").isin(languages)).select("lang", "text").mapInArrow(
        lambda batches: _count(batches, languages), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(len(languages), BUCKETS).T + 0.5
    logs = np.log(counts / counts.sum(axis=0)).astype(np.float32)

    schema = T.StructType([pages.schema[id_column], *T.StructType.fromDDL("host string, declared string, text_evidence array<double>")])
    schema[0].name = "id"
    read = known.mapInArrow(lambda batches: _read(batches, logs), schema)
    read = materialize(read.withColumn("text_lang", _best(F.col("text_evidence"), languages)).withColumn(
        "suffix", F.regexp_extract("host", "[^.]*$", 0)), "pages")

    # How common each language is by host, by suffix and overall.
    tally = F.array(*(F.count_if(F.col("text_lang") == language).cast("double") for language in languages))
    by_host = materialize(read.groupBy("host").agg(tally.alias("on_host")), "hosts")
    by_suffix = materialize(read.groupBy("suffix").agg(tally.alias("on_suffix")), "suffixes")
    overall = read.agg(tally).first()[0]
    everywhere = F.array(*(F.lit((n + 1) / (sum(overall) + len(languages))) for n in overall))

    # How often pages of each language declare each language; rare and unknown codes are one.
    code = F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("")
    confusion = np.full((len(languages) + 1, len(languages)), 0.5)
    codes = [*languages, ""]
    for said, language, n in read.where("declared IS NOT NULL").groupBy(code, "text_lang").count().collect():
        confusion[codes.index(said), languages.index(language)] += n
    confusion = np.log(confusion / confusion.sum(axis=0))
    # One row per language, and one for pages without a declaration.
    markup = pages.sparkSession.createDataFrame([*zip(codes, confusion.tolist()), ("-", [0.0] * len(languages))], "said string, markup array<double>")

    own = F.array(*((F.col("text_lang") == language).cast("double") for language in languages))

    def smoothed(level: str, above: Column) -> Column:
        others = F.zip_with(level, own, lambda n, self: n - self)
        total = F.aggregate(others, F.lit(0.0), lambda done, n: done + n)
        return F.zip_with(others, above, lambda n, share: (n + PRIOR_PAGES * share) / (total + PRIOR_PAGES))

    joined = read.withColumn("said", F.when(F.col("declared").isNull(), "-").otherwise(code)).join(F.broadcast(markup), "said").join(
        by_suffix, "suffix").join(by_host, "host")
    scored = joined.withColumn("suffix_share", smoothed("on_suffix", everywhere)).withColumn(
        "share", smoothed("on_host", F.col("suffix_share")))
    scored = scored.withColumn("score", F.zip_with(F.zip_with("text_evidence", "markup", lambda a, b: a + b), "share", lambda a, b: a + F.ln(b)))
    total = F.aggregate("score", F.lit(0.0), lambda done, one: done + F.exp(one - F.array_max("score")))
    return scored.select(F.col("id").alias(id_column), "host", "declared", "text_lang", _best(F.col("score"), languages).alias("lang"),
                         (1 / total).alias("confidence"))
