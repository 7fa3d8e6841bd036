"""Mix the sources of a corpus to target weights, without sorting the documents.

Sources share a number of words by weight, each at most a few times its own size. A source
takes whole passes over its documents while its target allows; for the rest, a document is
taken if its hash lies below a threshold. Thresholds come from histograms: words are summed by
source and range of hashes, and only the range in which the budget ends is divided further. A
larger target takes all that a smaller one takes.

Long documents (over a thousandth of their source, so at most a thousand) are settled first and
in proportion; the many short ones then fill what is left of the budget closely.

Defined results: a NULL text has no words and is never taken; documents without a source form a
source of their own, the last; rows alike in id and text are taken or left together; a column
`mix` of the input is replaced, other columns stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.llm.scratch import materialize

WORD = r"[^ \t-\r]+"
PLACE_BITS = 60
STEP_BITS = 15          # a histogram has at most 2 ** 15 ranges for each source
LONG_SHARE = 1000       # a long document holds more than 1 / LONG_SHARE of its source


def measure(docs: DataFrame, keep: Sequence[str] | None = None, seed: int = 0) -> DataFrame:
    """The columns `keep` (all without it) and `mix`: source, words and place of each document.

    The place is a hash of id and text below 2 ** 60; another `seed` draws another mix.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "mix"]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PLACE_BITS)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(*kept, F.struct(F.col("source").alias("source"), size.alias("size"), place.alias("place")).alias("mix"))


def numbered(sources: DataFrame) -> DataFrame:
    """`sources` with the column `number`: their place in code-point order from 0, NULL last."""
    order = F.col("source").asc_nulls_last()
    dealt = materialize(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = dealt.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return dealt.join(parts, "part").withColumn("number", F.col("before") + inside - 1).drop("part", "before")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words each source gives: `number, source, source_size, target`.

    Sources take the `weights` in turn and get `share` times all words together. None gets more
    than `most` times its size; what it leaves goes to the others by weight.
    """
    sources = numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = materialize(sources.select("number", "source", "source_size", weight.cast("double").alias("weight")), "sources")
    limit = F.col("source_size") * float(most)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Words for each unit of weight. It only rises, and each round meets the limit of another source.
    level, full = 0.0, -1
    while True:
        reached = F.lit(level) * F.col("weight") >= limit
        state = sources.agg(F.count_if(reached).alias("full"), F.sum(F.when(reached, limit)).alias("given"),
                            F.sum(F.when(~reached, F.col("weight"))).alias("open")).first()
        if state.full == full or not state.open:
            break
        level, full = (budget - (state.given or 0.0)) / state.open, state.full
    return sources.select("number", "source", "source_size", F.least(F.lit(level) * F.col("weight"), limit).alias("target"))


def _long_cuts(places: DataFrame) -> DataFrame:
    """Per source with long documents: the place before which they are taken, and their words."""
    by_place = places.where("long").groupBy("number", "place").agg(F.sum("size").alias("size"), F.first("rest_share").alias("rest_share"))
    source = Window.partitionBy("number")
    summed = by_place.withColumns({
        "upto": F.sum("size").over(source.orderBy("place")), "budget": F.sum("size").over(source) * F.col("rest_share")})
    fits = F.col("upto") - F.col("size") / 2 <= F.col("budget")
    return summed.groupBy("number").agg(
        F.coalesce(F.max(F.when(fits, F.col("place") + 1)), F.lit(0)).alias("long_cut"),
        F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("long_taken"))


def _short_cuts(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: the place before which short documents are taken, to meet `budget`."""
    done = None
    open_ranges = budgets.select("number", "budget", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("below"))
    shift = PLACE_BITS
    while True:
        width, shift = shift, shift - STEP_BITS
        ranges = (places.where("NOT long AND size > 0").join(open_ranges, "number")
                  .where(F.shiftright("place", width) == F.shiftright("start", width))
                  .groupBy("number", "budget", "below", F.shiftright("place", shift).alias("range"))
                  .agg(F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last")))
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("number").orderBy("range"))
        # The range in which the budget ends; a budget for all documents has none.
        ends = (ranges.withColumn("upto", upto).where("upto > budget").groupBy("number", "budget")
                .agg(F.min_by(F.struct("range", "size", "first", "last", "upto"), "range").alias("end")).select("number", "budget", "end.*"))
        found = materialize(ends, "mix-ranges")
        settled = found.where("first = last").select(
            "number", F.when(F.col("upto") - F.col("size") / 2 <= F.col("budget"), F.col("first") + 1).otherwise(F.col("first")).alias("short_cut"))
        done = settled if done is None else done.unionByName(settled)
        if found.where("first < last").isEmpty():
            return done
        open_ranges = found.where("first < last").select(
            "number", "budget", F.shiftleft("range", shift).alias("start"), (F.col("upto") - F.col("size")).alias("below"))


def plan_mix(measured: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """What each source gives, from documents measured by :func:`measure` and stored.

    Columns: `source, source_size, target`, the whole `passes` over the source, and the places
    `long_cut` and `short_cut` before which a long or short document is taken once more.
    """
    sizes = measured.select("mix.*")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(source_targets(sizes, weights, share, most).withColumn("passes", passes.cast("long")), "mix-targets")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    places = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "size", "place", (F.col("size") * LONG_SHARE > F.col("source_size")).alias("long"),
        (rest / F.col("source_size")).alias("rest_share"))
    longs = materialize(_long_cuts(places), "mix-long-cuts")
    budgets = targets.join(longs, "number", "left").select("number", (rest - F.coalesce("long_taken", F.lit(0))).alias("budget"))
    shorts = _short_cuts(places, budgets)
    everything = 1 << PLACE_BITS
    return targets.join(longs, "number", "left").join(shorts, "number", "left").select(
        "source", "source_size", "target", "passes", F.coalesce("long_cut", F.lit(0)).alias("long_cut"),
        F.coalesce("short_cut", F.lit(everything)).alias("short_cut"))


def apply_plan(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """`measured` with `mix` holding how often to take each document, and what its source gives.

    `mix` gets the fields `size, source_size, target, copies, taken`; `taken` counts words.
    """
    plan = plan.select(F.col("source").alias("_source"), F.struct(*[c for c in plan.columns if c != "source"]).alias("_plan"))
    cut = F.when(F.col("mix.size") * LONG_SHARE > F.col("_plan.source_size"), F.col("_plan.long_cut")).otherwise(F.col("_plan.short_cut"))
    copies = F.when(F.col("mix.size") > 0, F.col("_plan.passes") + (F.col("mix.place") < cut).cast("long")).otherwise(0)
    mix = F.struct(F.col("mix.size").alias("size"), F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
                   copies.alias("copies"), (copies * F.col("mix.size")).alias("taken"))
    joined = measured.join(plan, F.col("mix.source").eqNullSafe(F.col("_source")))
    return joined.withColumn("mix", mix).drop("_source", "_plan")


def mix_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """`docs` with the column `mix`, which says how often the mix takes each document."""
    plan = plan_mix(materialize(measure(docs, [], seed), "mix-sizes"), weights, share, most)
    return apply_plan(measure(docs, seed=seed), plan)
