"""Near-duplicate groups by one-permutation MinHash.

1. Texts with the same words count as one from here on, however often they occur.
2. One hash of every shingle fills all bins of a signature: the first digits name the bin,
   the rest compete for its minimum. Empty bins borrow from filled ones, each along its own
   random path, which keeps the estimate of similarity unbiased (optimal densification).
3. Texts that agree in a whole band of bins share a bucket. A bucket proposes a star: one
   of its texts against each of the others, so pairs grow with the members and not with
   their square.
4. Pairs are confirmed on the full shingle sets and joined into components. A text may
   resemble others of its bucket but not the star's centre; buckets that still hold
   several components get new centres until a round finds no further link.
5. What the stars may have missed is found exactly. Similar texts share one of their rarest
   shingles, so the texts of buckets that are still open are joined on these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.components import components
from careloom.llm.scratch import materialize
from careloom.llm.words import find_words, mix, runs_of, small_batches

# 42 bands of 6 bins: texts of similarity 0.8 share a bucket but for 3 in a million.
BANDS, ROWS = 42, 6
BINS = BANDS * ROWS

# Cells that count how common shingles are; a rare one may look common, which costs no link.
CELLS = 1 << 18

# A text's place in its batch takes 12 bits of a sort key, the shingle's hash 52.
_HASH_BITS = np.uint64(52)


def shingle_keys(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (text, shingle) keys of up to 4,096 texts, and two hashes of each text's words.

    A text with fewer than `size` words has their whole sequence as its one shingle.
    """
    words = find_words(column, lower=True)
    hashes, room, text_of = words.hashes(), words.room(), words.text_of
    counts = np.diff(words.first)
    shingles, owners = runs_of(hashes, size)[room >= size], text_of[room >= size]
    for n in range(1, size):
        short = (counts[text_of] == n) & (room == n)
        shingles = np.concatenate((shingles, runs_of(hashes, n)[short] + np.uint64(n)))
        owners = np.concatenate((owners, text_of[short]))
    keys = np.unique(owners.astype(np.uint64) << _HASH_BITS | mix(shingles) >> np.uint64(64) - _HASH_BITS)
    sequence = np.zeros((2, len(column)), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        place = (counts[text_of] - room).astype(np.uint64)
        for k in range(2):
            terms = mix(hashes + mix(place * np.uint64(2) + np.uint64(k)))
            sequence[k, filled] = np.add.reduceat(terms, words.first[filled])
    return keys, counts, sequence


def signatures(keys: np.ndarray, n: int) -> np.ndarray:
    """One row of BINS minima for each of `n` texts; rows of texts without shingles are 0."""
    owner = (keys >> _HASH_BITS).astype(np.int64)
    value = keys & np.uint64((1 << int(_HASH_BITS)) - 1)
    cell = owner * BINS + (value * np.uint64(BINS) >> _HASH_BITS).astype(np.int64)
    cells, first = np.unique(cell, return_index=True)   # keys are sorted: the first is the least
    filled = np.zeros(n * BINS, dtype=bool)
    filled[cells] = True
    out = np.zeros(n * BINS, dtype=np.uint64)
    out[cells] = value[first] + np.uint64(1)
    has = np.repeat(np.bincount(owner, minlength=n) > 0, BINS)
    empty, attempt = np.flatnonzero(~filled & has), 1
    while len(empty):
        draw = mix((empty % BINS + attempt * BINS).astype(np.uint64)) % np.uint64(BINS)
        source = empty - empty % BINS + draw.astype(np.int64)
        found = filled[source]
        out[empty[found]] = out[source[found]]
        empty, attempt = empty[~found], attempt + 1
    return out.reshape(n, BINS)


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        n = batch.num_rows
        keys, counts, (one, two) = shingle_keys(batch.column("text"), size)
        cells = signatures(keys, n).reshape(n, BANDS, ROWS)
        bands = mix(np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)))
        for k in range(ROWS):
            bands = mix(bands + cells[:, :, k])
        shingles = np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=n)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(shingles, pa.int64()), lists],
            names=["id", "one", "two", "n_shingles", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text_a", "text_b"):
        a, b = (shingle_keys(batch.column(name), size)[0] for name in ("text_a", "text_b"))
        count = [np.bincount((x >> _HASH_BITS).astype(np.int64), minlength=batch.num_rows)
                 for x in (a, b, np.intersect1d(a, b, assume_unique=True))]
        linked = (100 * count[2] >= percent * (count[0] + count[1] - count[2])) & (count[2] > 0)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _tally(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, dtype=np.int64)
    for batch in small_batches(batches, "text"):
        keys = shingle_keys(batch.column("text"), size)[0]
        counts += np.bincount((keys % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], common: np.ndarray, size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, of which a similar text has one, and their places in order of rarity.

    Texts that share `percent` of their union share as much of the larger one, and of the smaller
    one 2 * percent / (100 + percent). The fewer shingles that the latter needs are marked ``few``.
    """
    for batch in small_batches(batches, "text"):
        keys = shingle_keys(batch.column("text"), size)[0]
        owner = (keys >> _HASH_BITS).astype(np.int64)
        order = np.lexsort((keys, common[(keys % np.uint64(CELLS)).astype(np.int64)], owner))
        n = np.bincount(owner, minlength=batch.num_rows)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(n) - n, n)
        total = n[owner]    # keys are sorted by owner, before and after
        chosen = place <= total + -percent * total // 100
        few = place <= total + -2 * percent * total // (100 + percent)
        shingle = keys[order] & np.uint64((1 << int(_HASH_BITS)) - 1)
        rows = batch.select(["id", "component"]).take(pa.array(owner[chosen]))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(shingle[chosen].view(np.int64)), pa.array(total[chosen]), pa.array(place[chosen]), pa.array(few[chosen])],
            names=["id", "component", "shingle", "n", "place", "few"])


def _sharing_rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of texts (``id``, ``component``, ``text``) of different components that may be similar; none is missed."""
    tally = texts.select("text").mapInArrow(lambda batches: _tally(batches, size), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(CELLS, dtype=np.int64)
    common[tally["cell"].to_numpy()] = tally["n"].to_numpy()
    rare = materialize(texts.mapInArrow(lambda batches: _rarest(batches, common, size, percent), T.StructType([
        texts.schema["id"], T.StructField("component", texts.schema["component"].dataType),
        *T.StructType.fromDDL("shingle long, n long, place long, few boolean")])), "rare-shingles")
    small, large = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", "n", "place", "few"))) for side in "ab")
    # At the first shingle that two texts share, enough others must be left to come.
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return small.where("few_a").join(large, "shingle").where(
        "component_a <> component_b AND (n_a < n_b OR n_a = n_b AND id_a < id_b)").where(
        left * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose word shingles overlap by `percent` or more of their union.

    Returns a row for each document: the id column, ``n_shingles`` (distinct shingles of
    `shingle_words` words, A-Z in lower case), ``component_id`` (the least id of its group)
    and ``kept`` (true for that one). Texts that are NULL, empty or blank have no shingles
    and stay alone. Rows with the same id count as one node, linked to what any of them
    resembles. Rows with a NULL id join the group of texts with the same words, if one of
    those has an id; else their component is NULL. They are never kept beside such a copy.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType
    signed = materialize(texts.mapInArrow(lambda batches: _sign(batches, shingle_words), T.StructType([
        T.StructField("id", id_type), T.StructField("one", T.LongType()), T.StructField("two", T.LongType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])), "signed")

    worded = signed.where("n_shingles > 0")
    same_words = worded.groupBy("one", "two").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    alike = materialize(worded.select("id", "one", "two").join(same_words.where("first < last"), ["one", "two"]).where("id > first").select(
        F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "copies")
    buckets = worded.join(alike.select(F.col("b").alias("id")).distinct(), "id", "left_anti").where("id IS NOT NULL").select(
        "id", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = materialize(buckets.join(crowded.select("bucket", "first"), "bucket"), "members")
    some = members.select("id").distinct()
    texts = materialize(texts.join(some, "id", "left_semi"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
            texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return materialize(compared.select("a", "b", "text_a", "text_b").mapInArrow(
            lambda batches: _similar(batches, shingle_words, percent), pairs.schema).distinct(), "links")

    links = tried = None
    proposed = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    rounds, groups = 0, None
    while True:
        proposed = materialize(proposed, "pairs")
        found = confirmed(proposed)
        if links is not None and found.isEmpty():
            break
        links = found if links is None else links.union(found)
        tried = proposed if tried is None else tried.union(proposed)
        groups = components(links.union(alike))
        rounds += 1

        # Buckets that still hold several groups: another member against those outside its group.
        grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "bucket", "id", F.coalesce("component", "id").alias("component"))
        centre = F.min_by(F.struct("id", "component"), F.xxhash64("id", "bucket", F.lit(rounds)))
        open_buckets = grouped.groupBy("bucket").agg(
            centre.alias("centre"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        proposed = grouped.join(open_buckets, "bucket").where("component <> centre.component").select(
            F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct().join(
            tried, ["a", "b"], "left_anti")

    unsettled = grouped.join(open_buckets, "bucket", "left_semi").select("id", "component").distinct()
    unsettled = materialize(texts.join(unsettled, "id"), "unsettled")
    if not unsettled.isEmpty():
        proposed = materialize(_sharing_rare_shingles(unsettled, shingle_words, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
        found = confirmed(proposed)
        if not found.isEmpty():
            groups = components(links.union(alike).union(found))

    by_words = same_words.where("first IS NOT NULL").select("one", "two", "first")
    nameless = signed.where("id IS NULL").join(by_words, ["one", "two"], "left").select(
        "id", "n_shingles", F.col("first").alias("node"))
    named = signed.where("id IS NOT NULL").select("id", "n_shingles", F.col("id").alias("node"))
    placed = named.union(nameless).join(groups, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return placed.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules: int) -> DataFrame:
    """Keep one document of each group that :func:`near_duplicates` finds with `rules`.

    Of several rows with one id the first that comes stays. Rows without an id can't be told
    apart by it: exact repeats among them go, the others stay.
    """
    groups = near_duplicates(docs, id_column=id_column, text_column=text_column, **rules)
    kept = materialize(groups.where(F.col("kept") & F.col(id_column).isNotNull()).select(id_column).distinct(), "kept")
    named = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return named.unionByName(docs.where(F.col(id_column).isNull()).dropDuplicates([text_column]))
