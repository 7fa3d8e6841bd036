"""Remove passages that the corpus holds more than once, byte by byte.

Every window of `length` bytes that also starts elsewhere is removed. A corpus has about as
many windows as bytes, so they aren't compared one by one. Each window picks an anchor: of
the long pieces inside it the one with the least hash. Equal windows pick equal anchors, and
neighbouring windows mostly share theirs, which leaves one row for many windows. Rows whose
anchor is unique need no further look. If all that a row's windows cover stands elsewhere
too, they are all repeated. Only the windows at the edges of repeated passages are compared
singly.

Prefix polynomial hashes give the hash of any piece in one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.scratch import discard, materialize
from careloom.llm.words import mix, small_batches, text_bytes

_BASE = 0x5851F42D4C957F2D
_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


class Pieces:
    """Hashes of any pieces of some bytes, from prefix polynomial hashes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        power = np.full(n + 1, _BASE, dtype=np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_SYMBOLS[data] * power[:-1], dtype=np.uint64)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` neighbouring values."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:len(values) - done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    piece = length * 5 // 8
    # A dozen arrays hold eight bytes for each byte of a batch.
    for batch in small_batches(batches, "text", size=1_000_000):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < length:
            continue
        pieces, at = Pieces(data), np.arange(len(data) - piece + 1)
        hashes = pieces.hashes(at, at + piece)
        # The place, from the right, decides between equal hashes; places take 32 bits.
        chosen = least(hashes >> np.uint64(32) << np.uint64(32) | (2**32 - 1 - at).astype(np.uint64), length - piece + 1)
        anchor = 2**32 - 1 - (chosen & np.uint64(2**32 - 1)).astype(np.int64)
        begin = np.arange(len(anchor))
        owner = np.searchsorted(offsets, begin, side="right") - 1
        whole = begin + length <= offsets[owner + 1]
        begin, anchor, owner = begin[whole], anchor[whole], owner[whole]
        if not len(begin):
            continue
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))))
        number = np.diff(np.append(first, len(begin)))
        start, text = begin[first], owner[first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(text)), batch.column("size").take(pa.array(text)), pa.array(start - offsets[text], pa.int64()),
             pa.array(number, pa.int64()), pa.array(hashes[anchor[first]].view(np.int64)),
             pa.array(pieces.hashes(start, start + number - 1 + length).view(np.int64))],
            names=["doc", "size", "start", "number", "anchor", "whole"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", size=1_000_000):
        data, offsets = text_bytes(batch.column("text"))
        pieces, lists = Pieces(data), batch.column("runs")
        text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        run = lists.flatten()
        start, number = run.field("start").to_numpy(), run.field("number").to_numpy()
        place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(start, number)
        text = np.repeat(text, number)
        begin = place + offsets[text]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(text)), batch.column("size").take(pa.array(text)), pa.array(place),
             pa.array(pieces.hashes(begin, begin + length).view(np.int64))], names=["doc", "size", "start", "window"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        found = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = (text or "").encode()
            change = np.zeros(len(data) + 1, dtype=np.int64)
            for run in runs or []:
                change[run["start"]] += 1
                change[run["start"] + run["number"] - 1 + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            found.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(column, kind) for column, kind in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of `length` bytes which also starts elsewhere.

    Strings are judged on the input, within and across texts, never over their ends. Returns
    the id column, ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept_bytes``, which may begin or end inside a character. NULL is the
    empty text. Repeated rows of `length` bytes or more lose everything, as each repeats the
    other. Strings are compared by 64-bit hashes.
    """
    text = F.col(text_column)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("doc"), F.octet_length(text).cast("long").alias("size"),
                        text.alias("text"))
    runs = materialize(texts.where(F.col("size") >= length).select("doc", "size", "text").mapInArrow(
        lambda batches: _anchors(batches, length), "doc long, size long, start long, number long, anchor long, whole long"), "anchors")
    # Most anchors are unique; their rows go before anything wider is grouped.
    crowded = runs.groupBy("anchor").agg(F.count("*").alias("rows"), (F.min("whole") < F.max("whole")).alias("mixed")).where("rows > 1")
    pieces = materialize(runs.join(crowded.select("anchor", "mixed"), "anchor"), "pieces")
    discard(runs)
    wholes = materialize(pieces.groupBy("anchor", "whole", "mixed").agg(
        F.count("*").alias("copies"), F.min_by(F.struct("doc", "size", "start", "number"), "doc").alias("one")), "wholes")
    repeated = pieces.join(wholes.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select(
        "doc", "size", "start", "number").distinct()

    # Where an anchor stands in different surroundings, one of each kind is compared window by window.
    edges = wholes.where("mixed").select("one.*").groupBy("doc", "size").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
    # Repeated texts meet in the join's partitions, so dropping them there needs no further shuffle.
    edged = texts.select("doc", "size", "text").join(edges.hint("merge"), ["doc", "size"]).dropDuplicates(["doc", "size"])
    windows = materialize(edged.mapInArrow(
        lambda batches: _windows(batches, length), "doc long, size long, start long, window long"), "windows")
    shared = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.join(shared, "window", "left_semi").select("doc", "size", "start", F.lit(1).cast("long").alias("number"))

    removed = repeated.union(single).groupBy("doc", "size").agg(F.collect_list(F.struct("start", "number")).alias("runs"))
    return texts.join(removed.hint("merge"), ["doc", "size"], "left").select("id", "text", "runs").mapInArrow(
        lambda batches: _cut(batches, length), docs.select(F.col(id_column).alias("id"), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.lit("").alias("kept_sha256"), F.lit(b"").alias("kept_bytes")).schema).withColumnRenamed("id", id_column)
