"""Score whole texts with a word count model and a causal attention model.

Both learn from all training documents. Every text is scored in full, in overlapping windows.

The count of a word is looked up in two ways. Words that make up more than one in
`frequent` training words are at most `frequent` in number, so tasks get a table of them.
The others are joined by word; none of them is frequent enough to overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.attention_training import learn_model, open_texts
from careloom.llm.causal_model import CausalModel, keep_freed_memory
from careloom.llm.scratch import materialize
from careloom.llm.subwords import tokenizer_folder
from careloom.llm.words import among, find_words, small_batches, sums

LOG10 = np.log(10)
# Distinct words that a task gathers before it hands on their counts.
HELD_WORDS = 2_000_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in small_batches(batches, "text"):
        found, n = np.unique(find_words(batch.column("text"), lower=True).hashes(), return_counts=True)
        words, place = np.unique(np.concatenate((words, found)), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate((counts, n)), minlength=len(words)).astype(np.int64)
        if len(words) > HELD_WORDS:
            yield rows()
            words, counts = words[:0], counts[:0]
    yield rows()


def _score(batches: Iterator[pa.RecordBatch], known: np.ndarray, logs: np.ndarray, model: CausalModel,
           folder: str) -> Iterator[pa.RecordBatch]:
    """A row for each text, then rows for its words outside the table `known`, all under one row number."""
    keep_freed_memory()
    row = TaskContext.get().partitionId() << 40
    for batch in small_batches(batches, "text", size=1_000_000):
        n = batch.num_rows
        words = find_words(batch.column("text"), lower=True)
        distinct, place = np.unique(words.hashes(), return_inverse=True)
        at = among(distinct, known)
        values = np.append(logs, 0)[at][place]    # words outside the table, at -1, add 0
        rare = at[place] < 0
        total = np.concatenate(([0], np.cumsum(values)))
        ids, bounds = open_texts(batch.column("text"), folder)
        chances = model.log_probabilities(ids, bounds)

        pairs, times = np.unique(words.text_of[rare] * len(distinct) + place[rare], return_counts=True)
        owner, word = np.divmod(pairs, max(len(distinct), 1))
        texts = pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(n)), batch.column("id"), batch.column("held_out"), pa.array(np.diff(words.first), pa.int64()),
             pa.array(sums(~rare, words.first), pa.int64()), pa.array(total[words.first[1:]] - total[words.first[:-1]]),
             pa.array(np.add.reduceat(chances, bounds[:-1]) / LOG10), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())],
            names=["row", "id", "held_out", "n_words", "n_common", "common_score", "score", "word", "times"])
        yield texts
        yield pa.RecordBatch.from_arrays(
            [pa.array(row + owner), *(pa.nulls(len(owner), texts.schema.field(k).type) for k in range(1, 7)),
             pa.array(distinct[word].view(np.int64)), pa.array(times)], schema=texts.schema)
        row += n


def score_texts(docs: DataFrame, frequent: int = 2_000_000, id_column: str = "doc_id",
                text_column: str = "text", vocabulary_folder: str | None = None) -> DataFrame:
    """Score every document with models learned from four fifths of them.

    A document is held out if the CRC-32 of its id, as text, leaves 1 when divided by 5.
    Tokens are white-space separated words, A-Z in lower case, and an end. Returns the id
    column, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed counts) and ``score``
    (log10 probability of the whole text by the attention model).

    NULL and empty texts are the end alone; a NULL id counts as training. Repeated rows are
    learned from and scored as often as they occur. Without training documents both models
    are uniform. Words are compared by 64-bit hashes.
    """
    folder = tokenizer_folder(vocabulary_folder)
    held_out = F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    training = texts.where("NOT held_out")

    counts = materialize(training.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    total = words + ends
    unit = float(np.log10(total + 0.5 * (distinct + (ends > 0) + 1)))

    common = counts.where(F.col("n") * frequent > words).toArrow()
    known, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(known)
    known, logs = known[order], np.log10(n[order] + 0.5)

    model = learn_model(training, folder)
    tables = docs.sparkSession.sparkContext.broadcast((known, logs, model))

    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", docs.schema[id_column].dataType),
                           T.StructField("held_out", T.BooleanType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_common", T.LongType()), T.StructField("common_score", T.DoubleType()),
                           T.StructField("score", T.DoubleType()), T.StructField("word", T.LongType()), T.StructField("times", T.LongType())])
    scored = materialize(texts.mapInArrow(lambda batches: _score(batches, *tables.value, folder), schema), "scored")

    rare = scored.where("times IS NOT NULL").select("row", "word", "times").join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"))
    n_tokens, zero = F.col("n_words") + 1, F.lit(0)
    return scored.where("times IS NULL").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", zero) + float(np.log10(ends + 0.5)) - n_tokens * unit).alias("base_score"),
        "score")
