"""Find benchmark passages in documents with winnowed fingerprints.

A passage counts when `window` consecutive words of a benchmark item stand in a document
(an item with fewer words counts as a whole). Hashing every run of `window` words of the
corpus against the benchmark would look up each word of the corpus. Winnowing keeps one
hash out of every few neighbouring shorter runs, the smallest. Two texts that share a whole
window choose the same one in it, so looking up the kept hashes alone misses no passage. A
hit is then extended: the windows around it are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.words import LETTERS_DIGITS, Words, among, find_words, runs_of, small_batches

# Words in a fingerprint; shorter windows are hashed as a whole.
GRAM = 6

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_starts", T.ArrayType(T.IntegerType())),
    T.StructField("hit_ends", T.ArrayType(T.IntegerType())),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
])


def kept_grams(hashes: np.ndarray, room: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowing: the word where each kept fingerprint starts, and the fingerprint.

    Of the fingerprints inside every run of `window` words the smallest is kept, the last
    of equal ones.
    """
    gram = min(GRAM, window)
    grams = runs_of(hashes, gram)
    starts = np.flatnonzero(room >= window)
    best, least = starts.copy(), grams[starts]
    for k in range(1, window - gram + 1):
        other = grams[starts + k]
        better = other <= least
        best[better] = starts[better] + k
        least = np.minimum(least, other)
    best = np.unique(best)
    return best, grams[best]


@dataclass
class Block:
    """Fingerprints and windows of some benchmark items, by window length."""

    ids: list[str]
    grams: dict[int, np.ndarray]      # sorted fingerprints
    windows: dict[int, np.ndarray]    # sorted distinct window hashes
    second: dict[int, np.ndarray]     # a second hash of each window, against collisions
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # per window: its first owner, all owners


def index_items(ids: list[str], texts: list[str | None], window: int) -> Block:
    """Index benchmark items; those without words match nothing."""
    words = find_words(pa.array(texts, pa.string()), LETTERS_DIGITS, lower=True)
    first, again, room = words.hashes(), words.hashes(seed=1), words.room()
    per_item = np.repeat(np.diff(words.first), np.diff(words.first))
    block = Block(ids, {}, {}, {}, {})
    for size in np.unique(np.minimum(per_item, window)).tolist():
        own = (per_item >= window) if size == window else (per_item == size)
        starts = np.flatnonzero(own & (room >= size))
        hashes, seconds = runs_of(first, size)[starts], runs_of(again, size)[starts]
        _, grams = kept_grams(first, np.where(own, room, 0), size)
        order = np.lexsort((words.text_of[starts], hashes))
        distinct, begins = np.unique(hashes[order], return_index=True)
        block.grams[size], block.windows[size] = np.unique(grams), distinct
        block.second[size] = seconds[order][begins]
        block.owners[size] = np.append(begins, len(order)), words.text_of[starts][order]
    return block


def _windows_hit(words: Words, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per window length: where benchmark windows start, and which ones they are."""
    hashes, room = words.hashes(), words.room()
    again = None
    for size, grams in block.grams.items():
        starts, kept = kept_grams(hashes, room, size)
        hits = starts[among(kept, grams) >= 0]
        if not len(hits):
            continue
        # Extend: every window that holds a hit fingerprint, inside the text.
        near = np.unique(hits[:, None] - np.arange(size - min(GRAM, size) + 1))
        near = near[near >= 0]
        near = near[room[near] >= size]
        which = among(runs_of(hashes, size)[near], block.windows[size])
        near, which = near[which >= 0], which[which >= 0]
        again = words.hashes(seed=1) if again is None else again
        sure = runs_of(again, size)[near] == block.second[size][which]
        yield size, near[sure], which[sure]


def _lists(rows: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def _scan(batches: Iterator[pa.RecordBatch], block: Block, text_column: str, earlier: str | None,
          names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, text_column):
        words, n = find_words(batch.column(text_column), LETTERS_DIGITS, lower=True), batch.num_rows
        depth = np.zeros(len(words.start) + 1, dtype=np.int32)
        pairs = [(row, item) for row, items in enumerate(batch.column(earlier).field("item_ids").to_pylist() if earlier else [])
                 for item in items]
        if earlier:
            before = batch.column(earlier)
            for name, step in (("hit_starts", 1), ("hit_ends", -1)):
                lists = before.field(name)
                owner = np.repeat(words.first[:-1], np.diff(lists.offsets.to_numpy()))
                np.add.at(depth, owner + lists.flatten().to_numpy(), step)
        text_of = words.text_of
        for size, starts, which in _windows_hit(words, block):
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + size, -1)
            found = np.unique(np.stack((text_of[starts], which)), axis=1)
            begins, owners = block.owners[size]
            for row, window in found.T.tolist():
                pairs += {(row, block.ids[k]) for k in owners[begins[window]:begins[window + 1]].tolist()}
        hit = np.cumsum(depth[:-1]) > 0
        # Runs of hit words, cut where a text begins.
        opens, closes = hit.copy(), hit.copy()
        opens[1:] &= ~hit[:-1] | (text_of[1:] != text_of[:-1])
        closes[:-1] &= ~hit[1:] | (text_of[1:] != text_of[:-1])
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        rows = text_of[starts]
        pairs = sorted(set(pairs))
        result = pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first), pa.int64()),
             _lists(rows, pa.array(starts - words.first[rows], pa.int32()), n),
             _lists(rows, pa.array(ends - words.first[rows], pa.int32()), n),
             _lists(np.array([row for row, _ in pairs], dtype=np.int64), pa.array([item for _, item in pairs], pa.string()), n)],
            names=RESULT.names)
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names[:-1]), result], names=names)


def _blocks(items: DataFrame, id_column: str, text_column: str, size: int) -> Iterator[tuple[list, list]]:
    ids, texts, chars = [], [], 0
    for row in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        if chars > size:
            yield ids, texts
            ids, texts, chars = [], [], 0
        ids.append(row[0] or "")
        texts.append(row[1])
        chars += len(row[1] or "")
    yield ids, texts


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text",
                       keep: list[str] | None = None, result: str = "contamination",
                       block_chars: int = 50_000_000) -> DataFrame:
    """Add what each document shares with the benchmark `items` as the struct `result`.

    ``n_words`` counts the words: runs of letters, digits and non-ASCII characters, A-Z in
    lower case. ``hit_starts`` and ``hit_ends`` are the runs of words inside benchmark
    windows, ``item_ids`` the items with such windows, sorted as text.

    Tasks get the fingerprints of at most about `block_chars` characters of items at a
    time; a larger benchmark passes over the documents block by block, without a shuffle.
    `keep` names the columns to return (default all). A column already called `result` is
    replaced. NULL and empty texts have no words, and an empty benchmark hits nothing.
    Repeated documents get equal results; repeated item ids count once.
    """
    keep = [name for name in (keep or docs.columns) if name != result]
    names = list(dict.fromkeys([*keep, text_column]))
    frame, earlier = docs.select(*names), None
    for ids, texts in _blocks(items, item_id_column, item_text_column, block_chars):
        block = frame.sparkSession.sparkContext.broadcast(index_items(ids, texts, window))
        schema = T.StructType([*(docs.schema[name] for name in names), T.StructField(result, RESULT)])

        def scan(batches, block=block, earlier=earlier, out=schema.names):
            return _scan(batches, block.value, text_column, earlier, out)

        frame, earlier = frame.mapInArrow(scan, schema), result
    return frame.select(*keep, result)
