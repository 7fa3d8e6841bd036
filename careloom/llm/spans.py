"""Pattern matches with their places in a text, by Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a match that are kept with it.
CONTEXT = 40

SPANS = "array<struct<start: int, end: int, value: string, before: string>>"
NONE = f"cast(array() AS {SPANS})"

# Long lists are worked off in blocks of this many: appending to a list copies it.
BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with `value` computed a single time, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The numbers of the blocks of a list that isn't empty."""
    return F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))


def _block(items: Column, number: Column) -> Column:
    return F.slice(items, number * BLOCK + 1, F.lit(BLOCK))


def with_spans(frame: DataFrame, patterns: dict[str, str], text_column: str = "text") -> DataFrame:
    """Add for each name in `patterns` the leftmost non-overlapping matches of its pattern.

    A match has ``start`` and ``end`` (counted in characters, end exclusive), ``value`` and
    ``before``: the text since the previous match, at most CONTEXT characters. Patterns are
    Java regular expressions that match no empty text. NULL has no matches.
    """
    found = frame.withColumns({f"_{name}": F.regexp_extract_all(text_column, F.lit(pattern), F.lit(0))
                               for name, pattern in patterns.items()})

    def placed(name: str, pattern: str) -> Column:
        pairs = F.arrays_zip(F.split(text_column, pattern, -1).alias("gap"), F.col(f"_{name}").alias("value"))
        start = F.expr(f"struct(0 AS at, cast(array() AS array<{SPANS}>) AS blocks)")

        def step(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        def all_steps(matched: Column) -> Column:
            return F.aggregate(_blocks(matched), start, lambda done, number: F.aggregate(
                _block(matched, number), F.struct(done["at"].alias("at"), F.expr(NONE).alias("spans")), step,
                lambda last: F.struct(last["at"].alias("at"), F.array_append(done["blocks"], last["spans"]).alias("blocks"))))["blocks"]

        matched = F.filter(pairs, lambda pair: pair["value"].isNotNull())
        return F.when(F.size(f"_{name}") > 0, F.flatten(_once(matched, all_steps))).otherwise(F.expr(NONE))

    return found.withColumns({name: placed(name, pattern) for name, pattern in patterns.items()}).drop(
        *(f"_{name}" for name in patterns))


def listed(kinds: list[str], by_start: bool = False) -> Column:
    """The spans in the columns `kinds` as ``kind:start:end``, in the order of `kinds`, then start.

    With `by_start` the start comes first.
    """
    def named(rank: int, kind: str) -> Column:
        def keyed(span: Column) -> Column:
            keys = (span["start"], F.lit(rank)) if by_start else (F.lit(rank), span["start"])
            return F.struct(keys[0].alias("first"), keys[1].alias("second"),
                            F.concat_ws(":", F.lit(kind), span["start"], span["end"]).alias("name"))
        return F.transform(kind, keyed)

    ranked = [named(rank, kind) for rank, kind in enumerate(kinds)]
    return F.concat_ws(",", F.transform(F.array_sort(F.concat(*ranked)), lambda span: span["name"]))


def apart_from(candidates: str, kinds: list[str]) -> Column:
    """The spans in `candidates`, ordered by start, that overlap none in the columns `kinds`."""
    def overlap(one: Column, start: Column, end: Column) -> Column:
        return (one["start"] < end) & (start < one["end"])

    def clear(both: Column) -> Column:
        """What is left of a block; it is compared only with spans between its first and last one."""
        block, near = both["block"], both["near"]
        return F.filter(block, lambda one: ~F.exists(near, lambda other: overlap(other, one["start"], one["end"])))

    def with_near(block: Column, taken: Column) -> Column:
        first, last = block[0]["start"], F.element_at(block, -1)["end"]
        return F.struct(block.alias("block"), F.filter(taken, lambda other: overlap(other, first, last)).alias("near"))

    def apart(both: Column) -> Column:
        found, taken = both["found"], both["taken"]
        return F.when(F.size(found) > 0, F.flatten(F.transform(_blocks(found), lambda number: _once(
            _once(_block(found, number), lambda block: with_near(block, taken)), clear)))).otherwise(found)

    return _once(F.struct(F.col(candidates).alias("found"), F.concat(*kinds).alias("taken")), apart)
