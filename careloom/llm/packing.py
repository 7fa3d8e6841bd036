"""Best-fit packing of documents into training sequences, planned on a length histogram.

Whole documents keep their words together; only documents longer than a sequence are cut.
Best-fit packing looks for the fullest sequence that still has room for each piece. All
pieces of one length are interchangeable, so the plan is made on the number of pieces per
length, at most `capacity` numbers whatever the corpus size. Every piece then finds its
slot from its rank among the pieces of its length. Ranks come from counts per task, so no
task sees all pieces of a frequent length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.scratch import materialize
from careloom.llm.subwords import encode, tokenizer_folder

END_ID = 0


@dataclass(frozen=True)
class Run:
    """Pieces of one length that fill neighbouring sequences in the same way."""

    length: int
    rank: int          # rank of the first piece
    per_sequence: int  # pieces of this run in each sequence
    sequence: int      # first sequence
    offset: int        # where the run starts in each sequence


def plan_slots(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over `counts`, the number of pieces per length.

    Sequences filled alike are kept as ranges with one free size, so the work grows with
    the number of distinct lengths and not with the number of pieces.
    """
    runs: list[Run] = []
    free_sizes: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}
    used = 0

    def leave(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in ranges:
                insort(free_sizes, free)
            ranges.setdefault(free, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(free_sizes, length)
            if k < len(free_sizes):
                free = free_sizes[k]
                first, number = ranges[free].pop()
                if not ranges[free]:
                    del ranges[free], free_sizes[k]
            else:
                free, first, number = capacity, used, -(-left // (capacity // length))
                used += number
            per = min(free // length, left)
            take = min(number, left // per)
            runs.append(Run(length, rank, per, first, capacity - free))
            leave(free - per * length, first, take)
            leave(free, first + take, number - take)
            rank, left = rank + take * per, left - take * per
    return runs


def _pieces(batches: Iterator[pa.RecordBatch], capacity: int, folder: str) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, dtype=np.int64)
    for batch in batches:
        rows, piece, start, length, crc = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            ids = np.append(encode(text.as_py() or "", folder, special=True), np.uint32(END_ID)).astype("<u4")
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(ids[a:b].tobytes()))
        lengths = np.array(length, dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        ranked = lengths[order]
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked) + seen[ranked]
        seen += np.bincount(lengths, minlength=capacity + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(lengths), pa.array(crc, pa.int64()), pa.array(np.full(len(rows), block, dtype=np.int64)), pa.array(rank)],
            names=["id", "piece", "start", "length", "ids_crc32", "block", "rank"])


def pack(docs: DataFrame, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text",
         vocabulary_folder: str | None = None) -> DataFrame:
    """Pack every document's subword ids, closed by id 0, into sequences of `capacity` ids.

    Returns a row for each piece: the id column, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. NULL and empty texts are the closing id
    alone. Repeated rows are packed as often as they occur, NULL ids are kept, other
    columns are ignored, and no rows give no rows.
    """
    folder = tokenizer_folder(vocabulary_folder)
    fields = [T.StructField("id", docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
              *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32", "block", "rank"))]
    pieces = materialize(docs.select(id_column, text_column).mapInArrow(
        lambda batches: _pieces(batches, capacity, folder), T.StructType(fields)), "pieces")

    # Pieces of each length per task, and how many of them earlier tasks have.
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs = sorted(plan_slots(totals, capacity), key=lambda run: (run.length, run.rank))
    table = np.array([(r.length, r.rank, r.per_sequence, r.sequence, r.offset) for r in runs], dtype=np.int64).reshape(-1, 5)
    first_run = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sizes, ranks = length.to_numpy(), rank.to_numpy()
        out = np.empty((len(sizes), 2), dtype=np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            own = table[first_run[size]:first_run[size + 1]]
            _, start, per, sequence, offset = own[np.searchsorted(own[:, 1], ranks[rows], side="right") - 1].T
            place = ranks[rows] - start
            out[rows] = np.stack((sequence + place // per, offset + place % per * size), axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = pieces.join(earlier, ["length", "block"]).withColumn("slot", slot("length", F.col("rank") + F.col("earlier")))
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "slot.*")
