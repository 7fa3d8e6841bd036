"""Learn the attention model from every training text, spread over Spark tasks.

One pass over the texts counts which subword follows which, and cuts them into windows. Tasks
then train on windows of their own, each from the same parameters, and the
changes are averaged by parameter row. Both the counts and the training grow with the corpus;
what the driver holds is bounded by the model's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.causal_model import (
    BOUNDARY,
    CONTEXT,
    MIXTURE,
    PARAMETERS,
    SLOT_BITS,
    SLOT_FACTOR,
    VOCABULARY,
    WIDTH,
    CausalModel,
    classes,
    fit,
    initial_model,
    keep_freed_memory,
    observe,
)
from careloom.llm.scratch import materialize
from careloom.llm.subwords import encode
from careloom.llm.words import small_batches

# Distinct pairs that a task gathers before it hands on their counts.
HELD_PAIRS = 2_000_000
BATCH = 128
# Windows that one task trains on, at least; a small corpus is passed over until it has seen as many.
TASK_WINDOWS = 40_000


def open_texts(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts end to end, each opened by BOUNDARY, and the texts' places; NULL is empty."""
    opened = [np.append(np.uint32(BOUNDARY), encode(text or "", folder)) for text in texts.to_pylist()]
    return np.concatenate(opened).astype(np.int64), np.cumsum([0, *map(len, opened)])


def _observe(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    names = ["pair", "n", "window"]
    pairs, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts), pa.nulls(len(pairs), pa.binary())], names=names)

    for batch in small_batches(batches, "text"):
        if not batch.num_rows:
            continue
        found, seen = observe(*open_texts(batch.column("text"), folder), rng)
        found, n = np.unique(found, return_counts=True)
        pairs, place = np.unique(np.concatenate((pairs, found)), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate((counts, n)), minlength=len(pairs)).astype(np.int64)
        binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(seen.itemsize * (CONTEXT + 1)), len(seen), [None, pa.py_buffer(seen.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.int64()), binary.cast(pa.binary())], names=names)
        if len(pairs) > HELD_PAIRS:
            yield rows()
            pairs, counts = pairs[:0], counts[:0]
    yield rows()


def _train(batches: Iterator[pa.RecordBatch], model: CausalModel, passes: int, steps: int) -> Iterator[pa.RecordBatch]:
    """The changes to each parameter row that a task's windows bring about, times the number of windows."""
    keep_freed_memory()
    number = 0

    def chunks() -> Iterator[np.ndarray]:
        nonlocal number
        for batch in batches:
            number += batch.num_rows
            yield np.array([np.frombuffer(one, dtype=np.uint16) for one in batch.column("window").to_pylist()]).reshape(-1, CONTEXT + 1)

    after = fit(model, chunks() if passes == 1 else list(chunks()) * passes, steps, BATCH)
    change = np.concatenate([after[name] - model.weights[name] for name in PARAMETERS]).astype(np.float64) * number
    row = np.flatnonzero(change.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(row), pa.array(np.full(len(row), number)), *(pa.array(change[row, k]) for k in range(WIDTH))],
        names=["row", "n", *(f"c{k}" for k in range(WIDTH))])


def _counted_model(pairs: DataFrame) -> CausalModel:
    """The model that follows from how often each pair was seen."""
    slot = F.shiftright((F.col("pair") * SLOT_FACTOR).bitwiseAND(F.lit(2 ** 32 - 1)), 32 - SLOT_BITS)
    best = pairs.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "pair")).alias("best")).select("best.*").toArrow()
    kept, n = best["pair"].to_numpy(), best["n"].to_numpy()
    of = classes(kept, n)
    ids = pairs.sparkSession.createDataFrame(pa.table({"id": np.arange(VOCABULARY), "class": of}))
    sides = pairs.select(F.expr(f"pair div {VOCABULARY}").alias("id"), (F.col("pair") % VOCABULARY).alias("next"), "n")
    after_class = np.zeros((MIXTURE - 1, VOCABULARY))
    counted = sides.join(F.broadcast(ids), "id").groupBy("class", "next").agg(F.sum("n").alias("n")).toArrow()
    after_class[counted["class"].to_numpy(), counted["next"].to_numpy()] = counted["n"].to_numpy()
    after_id = np.zeros(VOCABULARY)
    counted = sides.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    after_id[counted["id"].to_numpy()] = counted["n"].to_numpy()
    return initial_model(of, after_class, after_id, kept, n)


def learn_model(texts: DataFrame, folder: str, rounds: int = 2) -> CausalModel:
    """Learn from the column ``text`` of all rows: every pair of subwords, and every window.

    The windows are dealt to `rounds` rounds of training; each begins with the averaged
    parameters of the one before. Without texts all subwords are equally likely.
    """
    observed = materialize(texts.select("text").mapInArrow(
        lambda batches: _observe(batches, folder), "pair long, n long, window binary"), "next-subwords")
    model = _counted_model(materialize(
        observed.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")), "subword-pairs"))
    windows = observed.where("window IS NOT NULL").select("window")
    schema = ", ".join(["row long", "n long", *(f"c{k} double" for k in range(WIDTH))])
    for turn in range(rounds):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(rounds)) == turn)
        number = own.count()
        if not number:
            continue
        tasks = max(number // TASK_WINDOWS, 1)
        passes = max(-(-TASK_WINDOWS // number) if tasks == 1 else 1, 1)
        steps = number * min(passes, 8) // tasks // BATCH
        shared = texts.sparkSession.sparkContext.broadcast(model)
        changes = own.coalesce(tasks).mapInArrow(
            lambda batches, shared=shared, passes=min(passes, 8), steps=steps: _train(batches, shared.value, passes, steps), schema)
        mean = changes.groupBy("row").agg(*((F.sum(f"c{k}") / F.sum("n")).alias(f"c{k}") for k in range(WIDTH))).toArrow()
        flat = np.concatenate([model.weights[name] for name in PARAMETERS])
        flat[mean["row"].to_numpy()] += np.stack([mean[f"c{k}"].to_numpy() for k in range(WIDTH)], axis=1).astype(np.float32)
        model.weights = dict(zip(PARAMETERS, np.split(flat, np.cumsum(list(PARAMETERS.values()))[:-1]), strict=True))
        model.tables = {}
    return model
