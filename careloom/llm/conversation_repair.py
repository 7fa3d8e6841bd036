"""Repair conversations at the least cost, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Keeping a turn is free, giving it another role costs 1, deleting it 2, a new
empty turn 5, and so does leaving a truncated turn in. Blank and repeated turns must go.

What the costs depend on, role and fault, is one letter per turn. Letters that often follow each
other in the whole corpus are joined into symbols again and again (Re-Pair), which gives a small
grammar. Each symbol has one table: from the state before it to the state after it, the least
cost and the edits that lead there. The table of a joined symbol is the min-plus product of its
parts, and its edits refer to theirs instead of repeating them, so the work on a common
stretch is done once for all conversations.

Defined results: turns are ordered by `turn`, NULL first, then role and the MD5 of the text; a
NULL role or text is empty; rows without `conv_id` form a conversation; other columns are
ignored. A conversation is read as a stream: its edits are one letter per turn in memory, its
texts are not held together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careloom.llm.scratch import materialize

SPACES = " \t\n\x0b\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
MAX_RULES = 64
FIRST_RULE = 0x100      # joined symbols are the characters from here on

# States of a repaired conversation: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}


# -- letters ------------------------------------------------------------------------------

def _ordered(turns: DataFrame, *more: Column) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(text)).alias("digest"), *more)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("digest").asc()]


def describe(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and its `shape`, one letter per turn.

    Counts of the first fault of each turn: `blank`, `duplicate` (role and text seen before) and
    `truncated` (no closing mark); `illegal` neighbours by role; `gaps` in the turn numbers.
    Letters are `d` for a turn that must go, else the role's initial, or `x`, in upper case if
    truncated.
    """
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    rows = _ordered(turns, (body == "").alias("is_blank"), (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("is_cut"))
    order = Window.partitionBy("conv_id").orderBy(*_order())
    rows = rows.select(
        "*", F.row_number().over(order).alias("place"), F.lag("turn").over(order).alias("turn_before"),
        F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1))).alias("pair"))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("is_blank"), "blank").when(repeat, "duplicate").when(F.col("is_cut"), "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    rows = rows.withColumn("fault", fault).withColumn(
        "letter", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))
    turn_count = F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turn_count, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("shape"))


# -- grammar ------------------------------------------------------------------------------

def learn_rules(shapes: DataFrame, max_rules: int = MAX_RULES) -> list[str]:
    """Pairs of symbols to join, in order; the i-th becomes the character FIRST_RULE + i.

    `shapes` holds each distinct `shape` and its number `n` of conversations. Each round takes
    the most frequent pairs that share no symbol, until none occurs twice.
    """
    rules: list[str] = []
    while len(rules) < max_rules:
        joined = F.col("shape")
        for i, pair in enumerate(rules):
            joined = F.replace(joined, F.lit(pair), F.lit(chr(FIRST_RULE + i)))
        places = F.when(F.length("joined") > 1, F.sequence(F.lit(1), F.length("joined") - 1))
        pairs = (shapes.select(joined.alias("joined"), "n")
                 .select(F.explode(F.transform(places, lambda i: F.substr("joined", i, F.lit(2)))).alias("pair"), "n")
                 .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair"))
        # There are at most as many pairs as symbols squared, whatever the number of turns.
        used: set[str] = set()
        for pair, _ in pairs.collect():
            if used.isdisjoint(pair) and len(rules) < max_rules:
                rules.append(pair)
                used |= set(pair)
        if not used:
            break
    return rules


# -- edits, as text or as (length, left part, right part) -----------------------------------

def _join(left, right):
    if not left or not right:
        return left or right
    return _size(left) + _size(right), left, right


def _size(edits) -> int:
    return len(edits) if isinstance(edits, str) else edits[0]


def _letters(edits) -> Iterator[str]:
    stack = [edits]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += [part[2], part[1]]


def _precedes(one, two) -> bool:
    """Whether `one` comes first in ASCII order; shared parts at the same place are skipped."""
    ones, twos = [one], [two]
    while ones and twos:
        a, b = ones.pop(), twos.pop()
        if a is b:
            continue
        if isinstance(a, str) and isinstance(b, str):
            shared = min(len(a), len(b))
            if a[:shared] != b[:shared]:
                return a < b
            ones += [a[shared:]] if a[shared:] else []
            twos += [b[shared:]] if b[shared:] else []
            continue
        split_a = not isinstance(a, str) and _size(a) >= _size(b)
        split_b = not isinstance(b, str) and _size(b) >= _size(a)
        if not split_a and not split_b:
            split_a, split_b = not isinstance(a, str), not isinstance(b, str)
        ones += [a[2], a[1]] if split_a else [a]
        twos += [b[2], b[1]] if split_b else [b]
    return not ones and bool(twos)


def _cheapest(options):
    """The option of least cost; of these, the first in ASCII order."""
    best = None
    for option in options:
        if best is None or option[0] < best[0] or (option[0] == best[0] and _precedes(option[1], best[1])):
            best = option
    return best


def _product(rows: Sequence[Sequence], table: Sequence[Sequence]) -> list[list]:
    """The min-plus product: ways through `rows`, then through `table`."""
    return [[_cheapest((a[0] + table[k][j][0], _join(a[1], table[k][j][1]))
                       for k, a in enumerate(row) if a and table[k][j]) for j in range(4)] for row in rows]


def _insertions() -> list[list]:
    """Ways to get from one state to another by new turns alone."""
    table: list[list] = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for state in (START, SYSTEM, ASSISTANT):
        table[state][USER] = (INSERT, "I")
    for state, edits in ((START, "II"), (SYSTEM, "II"), (USER, "I")):
        table[state][ASSISTANT] = (INSERT * len(edits), edits)
    return table


def _letter_table(letter: str) -> list[list]:
    """Ways through one turn, with new turns before it where they help."""
    options: dict = {(s, s): [(DELETE, "D")] for s in range(4)}
    if letter != "d":
        left_in = TRUNCATED if letter.isupper() else 0
        for before, after in NEXT.get(letter.lower(), {}).items():
            options.setdefault((before, after), []).append((left_in, "K"))
        for role in "ua":
            for before, after in NEXT[role].items():
                options.setdefault((before, after), []).append((left_in + RELABEL, "R"))
    return _product(_insertions(), [[_cheapest(options.get((i, j), [])) for j in range(4)] for i in range(4)])


def symbol_tables(rules: Sequence[str]) -> dict[str, list[list]]:
    """The table of every letter and, from the bottom up, of every joined symbol."""
    tables = {letter: _letter_table(letter) for letter in "dsuaxSUAX"}
    for i, (left, right) in enumerate(rules):
        tables[chr(FIRST_RULE + i)] = _product(tables[left], tables[right])
    return tables


def cheapest_edits(shape: str, rules: Sequence[str], tables: dict[str, list[list]]) -> tuple[int, str]:
    """The least cost of repairing a conversation and the initials of its edits.

    Edits are Keep, Rerole, Delete and Insert; of equally cheap ones, the first in ASCII order.
    """
    for i, pair in enumerate(rules):
        shape = shape.replace(pair, chr(FIRST_RULE + i))
    ways = [[(0, ""), None, None, None]]
    for symbol in shape:
        ways = _product(ways, tables[symbol])
    end = _product(ways, _insertions())[0]
    cost, edits = _cheapest(way for way in (end[START], end[ASSISTANT]) if way)
    return cost, "".join(_letters(edits))


# -- conversations --------------------------------------------------------------------------

def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults as in :func:`describe`, the least `cost` and the edits, `audit`.

    `conversations` may name further ids, of conversations without turns, which need no repair.
    """
    described = materialize(describe(turns), "conversation-shapes")
    rules = learn_rules(materialize(described.groupBy("shape").agg(F.count("*").alias("n")), "shapes"))
    tables = symbol_tables(rules)
    schema = T.StructType([*described.schema, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = batch.column("shape").to_pylist()
            found = {shape: cheapest_edits(shape, rules, tables) for shape in set(shapes)}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([found[s][0] for s in shapes], pa.int64()), pa.array([found[s][1] for s in shapes], pa.string())],
                [*batch.schema.names, "cost", "audit"])

    plans = described.mapInArrow(solve, schema).drop("shape")
    if conversations is None:
        return plans
    ids = conversations.select(F.col("conv_id").alias("_id")).unionByName(turns.select(F.col("conv_id").alias("_id"))).distinct()
    joined = ids.join(plans, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": ""}
    return joined.select(F.col("_id").alias("conv_id"), *[
        F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in plans.columns if c != "conv_id"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after their edits: `conv_id, turn, role, text`, turns counted from 0.

    The turns of a conversation come out next to each other and in order. Its edits travel ahead
    of its turns in the same sorted partition, so that neither waits for the other in memory.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _ordered(turns, text.alias("text"), F.lit(1).alias("kind"))
    heads = plans.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "digest")],
                         F.col("audit").alias("text"), F.lit(0).alias("kind"))
    dealt = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order())
    schema = T.StructType([turns.schema["conv_id"], T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
                           T.StructField("text", T.StringType())])

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, turn, before = None, "", 0, 0, ""
        for batch in _then_end(batches):
            out: list[tuple] = []

            def put(role: str | None, text: str) -> None:
                nonlocal turn, before
                role = role if role is not None else ("assistant" if before == "u" else "user")
                out.append((conv, turn, role, text))
                turn, before = turn + 1, role[:1]

            for next_conv, kind, role, text in batch:
                while at < len(edits) and edits[at] == "I":
                    put(None, "")
                    at += 1
                if kind == 0:
                    conv, edits, at, turn, before = next_conv, text, 0, 0, ""
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else None, text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*out) if out else [[]] * 4, ids_and_types)], schema.names)

    ids_and_types = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string()
                     for f in schema]
    return dealt.select("conv_id", "kind", "role", "text").mapInArrow(replay, schema)


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The rows of each batch, then one head without edits, which closes the last conversation."""
    for batch in batches:
        yield zip(*(column.to_pylist() for column in batch.columns))
    yield iter([(None, 0, None, "")])
