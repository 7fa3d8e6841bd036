"""Quality rules whose cutoffs carry a guarantee on rejected good documents.

A cutoff tuned by eye may reject far more good text in one language than in another. Here
documents labelled good and bad choose the cutoffs, for each stratum on its own. A cutoff
may be used only if an exact binomial test shows, at a chosen confidence, that it rejects
at most `limit` of the good documents. The tests of one rule run from the mildest cutoff
to the strictest and stop at the first that fails, and the confidence is shared among
rules and strata; so all cutoffs hold together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.scratch import materialize
from careloom.llm.words import SPACED, find_words, occurrence, runs_of, small_batches, span_hashes, sums

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_NOT_NEWLINE = np.arange(256) != 0x0A
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80

# Each rule rejects documents from a step on; steps are thousandths of a ratio.
STEPS = 1000
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, 50 * n_words)",
}


def _measure(batches: Iterator[pa.RecordBatch], text_column: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, text_column):
        column = batch.column(text_column)
        words = find_words(column)
        data, room = words.data, words.room()
        in_words = np.concatenate(([0], np.cumsum(SPACED[data])))
        bounds = np.concatenate((words.start, [len(data)]))[words.first] if len(words.start) else np.zeros(len(words.first), np.int64)

        lines = find_words(column, _NOT_NEWLINE)
        spoken = in_words[lines.end] > in_words[lines.start]
        _, later = occurrence(span_hashes(data, lines.start[spoken], lines.end[spoken]), lines.text_of[spoken])
        repeated = np.bincount(lines.text_of[spoken][later], minlength=batch.num_rows)

        whole = np.flatnonzero(room >= 3)
        several, _ = occurrence(runs_of(words.hashes(), 3)[whole], words.text_of[whole])
        covered = np.zeros(len(room), dtype=bool)
        for k in range(3):
            covered[whole[several] + k] = True

        found = [np.diff(words.first), sums((SPACED & _STARTS_CHARACTER)[data], bounds), sums(_SYMBOL[data], bounds),
                 repeated, sums(covered, words.first)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in keep), *(pa.array(x, pa.int64()) for x in found)], names=[*keep, *MEASURES])


def measure(docs: DataFrame, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """Add to each document what the rules look at; NULL and empty texts measure 0.

    ``n_words`` white-space separated words, ``word_chars`` characters in them,
    ``n_symbols`` of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in runs of three that the text holds more than once.
    `keep` names the columns to return (default all); those called like a measure are
    replaced.
    """
    keep = [name for name in (keep or docs.columns) if name not in MEASURES]
    schema = T.StructType([*(docs.schema[name] for name in keep), *(T.StructField(name, T.LongType()) for name in MEASURES)])
    names = list(dict.fromkeys([*keep, text_column]))
    return docs.select(*names).mapInArrow(lambda batches: _measure(batches, text_column, keep), schema)


def step(ratio: str) -> Column:
    """A ratio in thousandths, at most STEPS; documents without words are at 0."""
    return F.coalesce(F.least(F.floor(F.expr(ratio) * STEPS), F.lit(STEPS)), F.lit(0)).cast("int")


def at_most(k: int, n: int, share: float) -> float:
    """Probability of at most `k` successes in `n` trials of probability `share`."""
    terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(share)
             + (n - i) * math.log1p(-share) for i in range(min(k, n) + 1)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(term - top) for term in terms))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, doubt: float) -> int | None:
    """The step from which to reject, given good and bad documents per step.

    Of the cutoffs shown safe, the one that tells bad from good best, the mildest of equal
    ones; None if none is safe or none helps.
    """
    n, best, chosen = int(good.sum()), 0.0, None
    rejected, caught = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    for cut in range(STEPS, 0, -1):
        if cut < STEPS and rejected[cut] == rejected[cut + 1] and caught[cut] == caught[cut + 1]:
            continue
        if not n or rejected[cut] > limit * n or at_most(int(rejected[cut]), n, limit) > doubt:
            break
        gain = caught[cut] / max(bad.sum(), 1) - rejected[cut] / n
        if gain > best:
            best, chosen = gain, cut
    return chosen


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id",
                  good: str = "quality = 1", limit: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """Cutoffs of every rule per stratum, as columns named like the rules.

    With confidence ``1 - doubt``, each of them rejects at most `limit` of the stratum's
    good documents. A NULL cutoff turns the rule off, as in strata with too few labels.
    A document labelled several times counts as good only if all its labels say so.
    """
    verdicts = labels.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(F.expr(good)).alias("good")).where("good IS NOT NULL")
    held = measured.select(id_column, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                           F.explode(F.create_map(*(x for name, ratio in RULES.items() for x in (F.lit(name), step(ratio))))).alias("rule", "step"))
    counts = held.join(verdicts, id_column).groupBy("stratum", "rule", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = materialize(counts, "label-counts")
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        out = {"stratum": [rows["stratum"].iloc[0]]}
        for name in RULES:
            own = rows[rows["rule"] == name]
            tally = np.zeros((2, STEPS + 1), dtype=np.int64)
            tally[:, own["step"]] = own["good"], own["bad"]
            out[name] = [choose_cutoff(*tally, limit, doubt / tests)]
        return pd.DataFrame(out).astype({name: "Int32" for name in RULES})

    schema = "stratum string, " + ", ".join(f"{name} int" for name in RULES)
    return materialize(counts.groupBy("stratum").applyInPandas(choose, schema), "cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", min_words: int = 50) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    Documents of fewer than `min_words` words, or with more than half of them in repeated
    runs, fail whatever the labels say. Documents of strata without labels meet only these
    rules.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = cutoffs.select("stratum", F.struct(*RULES).alias("cutoff"))
    rejected = [F.coalesce(step(ratio) >= F.col(f"cutoff.{name}"), F.lit(False)) for name, ratio in RULES.items()]
    any_rejected = rejected[0]
    for other in rejected[1:]:
        any_rejected = any_rejected | other
    return (measured.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
            .join(limits, "stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~any_rejected).drop("stratum", "cutoff"))
