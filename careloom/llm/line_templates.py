"""Drop boilerplate lines that recur across documents, variable parts and all.

Licence notes, banners and log lines repeat with other numbers, names or dates in them. A
tree of fixed depth sorts the lines: first by their number of tokens, then by their leading
tokens. The lines of one leaf share a template: the tokens that most of them have in the
same place; what varies is a variable field. A line that agrees with its leaf's template in
most places belongs to it. Several notices may share a leaf with each other or with ordinary
lines, so the lines left over are sorted once more, by their last tokens, and get a template
for each such group. Any line that still fits none is its own template.

A template is boilerplate if it stands in several unrelated documents; two are enough for a
long line, which nobody writes twice by chance; where so few share it, only tokens with a
digit may differ. Near copies of one document share their lines too, but most other words as
well, and count as one. Their lines stay, for
near-duplicate removal to keep one of the copies. MinHash tells: of two texts that agree in
a whole band of minima, only one counts. Where few texts hold a long line, that would be too
coarse, so their sketches are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.scratch import materialize
from careloom.sources.store import mark_keys

# Leading tokens that choose a leaf, below the number of tokens.
DEPTH = 3
# Last tokens that sort what fits no leaf's template.
ENDING = 2
# Tokens with a digit are variable wherever they stand.
FIELD = "<*>"
SPACES = " \t\x0b\f\r"
# Near copies with a tenth of their words changed agree in a band but for 1 in 7,000; texts
# that share a third of their words seldom do.
BANDS, ROWS = 10, 5
# Word pairs that stand for a text.
PAIRS = 64
# Cells that tell which leaves many texts share; every task gets them, so their number is fixed.
CELLS = 1 << 20
# A text that shares this part of its word pairs with another is a copy or a part of it.
COPY = 0.5


def _single_spaced(line: Column) -> Column:
    """A line with one space between its tokens and none around them."""
    # Most lines are like that but for their ends, and need no regular expression.
    trimmed = F.trim(line)
    other = F.contains(trimmed, F.lit("  "))
    for space in SPACES[1:]:
        other = other | F.contains(line, F.lit(space))
    return F.when(other, F.regexp_replace(F.btrim(line, F.lit(SPACES)), r"[\x20\t\x0B\f\r]+", " ")).otherwise(trimmed)


def _masked(line: Column) -> Column:
    """The tokens of a single-spaced line, those with a digit as FIELD."""
    tokens = F.split(line, " ")
    fields = F.transform(tokens, lambda token: F.when(token.rlike("[0-9]"), F.lit(FIELD)).otherwise(token))
    return F.when(line.rlike("[0-9]"), fields).otherwise(tokens)


def _lines(docs: DataFrame, text_column: str) -> DataFrame:
    """The texts' lines that hold a word, single-spaced, by text and number."""
    text = F.col(text_column)
    split = docs.where(text.isNotNull()).select(
        F.xxhash64(text).alias("doc"), F.length(text).alias("size"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return split.where(F.ltrim("line", F.lit(SPACES)) != "").withColumn("line", _single_spaced(F.col("line")))


def _sketches(docs: DataFrame, text_column: str, wanted: DataFrame) -> DataFrame:
    """For each row whose text is among `wanted`: its number of distinct word pairs, and the PAIRS least of their hashes.

    A few other rows may have a sketch too.
    """
    text = F.col(text_column)
    texts = docs.where(text.isNotNull()).select(F.xxhash64(text).alias("doc"), text.alias("text"))
    words = mark_keys(texts, wanted, ["doc"], "wanted").where("wanted").select("doc", F.split("text", r"\s+").alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda one, two: F.xxhash64(one, two))
    distinct = words.select("doc", F.array_distinct(pairs).alias("pairs"))
    return distinct.select("doc", F.size("pairs").alias("n_pairs"), F.slice(F.sort_array("pairs"), 1, PAIRS).alias("sketch"))


def _bands(sketches: DataFrame) -> DataFrame:
    """A hash for each band of minima over a text's sketch, as ``bands``."""
    minima = sketches.select("doc", F.explode("sketch").alias("pair")).groupBy("doc").agg(
        *(F.min(F.xxhash64("pair", F.lit(k))).alias(f"least{k}") for k in range(BANDS * ROWS)))
    return minima.select("doc", F.array(*(
        F.xxhash64(F.lit(band), *(f"least{band * ROWS + k}" for k in range(ROWS))) for band in range(BANDS))).alias("bands"))


def _apart(held: DataFrame, bands: DataFrame) -> DataFrame:
    """The texts with each template that agree in no band with a lesser text that holds it."""
    first = held.join(bands, "doc").select("template", "doc", F.explode("bands").alias("band")).groupBy("template", "band").agg(
        F.min("doc").alias("doc"))
    return first.groupBy("template", "doc").count().where(F.col("count") == BANDS).select("template", "doc")


def _unlike(few: DataFrame, sketches: DataFrame) -> DataFrame:
    """Templates of `few` (``template``, ``doc``, ``first``) with a text that is no copy or part of their first text."""
    pairs = few.where("doc != first")
    needed = pairs.select("doc").union(pairs.select("first")).distinct()
    own = materialize(sketches.join(needed, "doc", "left_semi").dropDuplicates(["doc"]), "sketches-compared")
    other = own.withColumnsRenamed({"doc": "first", "n_pairs": "first_pairs", "sketch": "first_sketch"})
    both = pairs.join(own, "doc").join(other, "first")
    # The least hashes of two sets together are a fair sample of their union.
    union = F.slice(F.sort_array(F.array_union("sketch", "first_sketch")), 1, PAIRS)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch", "first_sketch"))) / F.size(union)
    overlap = shared / (1 + shared) * (F.col("n_pairs") + F.col("first_pairs"))
    return both.where(overlap < COPY * F.least("n_pairs", "first_pairs")).select("template").distinct()


def _usual_tokens(lines: DataFrame, group: str) -> DataFrame:
    """For each `group` of lines with ``tokens``: the tokens by place that more than half of them have, as ``usual``."""
    seen = lines.select(group, F.posexplode("tokens").alias("place", "token")).groupBy(group, "place", "token").count()
    sizes = lines.groupBy(group).count().withColumnRenamed("count", "lines")
    return seen.join(sizes, group).where("2 * count > lines").groupBy(group).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "token"))).alias("usual"))


def _in_enough_texts(lines: DataFrame, group: str) -> DataFrame:
    """The groups of lines that stand in at least ``least`` different texts, and their number of ``texts``."""
    texts = lines.groupBy(group, "least", "doc").count().groupBy(group, "least").agg(F.count("*").alias("texts"))
    return texts.where("texts >= least").select(group, "texts")


def find_boilerplate(docs: DataFrame, text_column: str = "text", least_documents: int = 8, alike: float = 0.7,
                     long_line: int = 30) -> DataFrame:
    """The boilerplate lines of each distinct text: ``doc`` and ``size``, its hash and length, and ``dropped``, their numbers.

    A template counts from `least_documents` unrelated texts on, one of `long_line` tokens or
    more from two on. `alike` is the share of its tokens that a line must have in common with
    a template.
    """
    # Only lines that others may share are split into all their tokens, further below.
    length = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64("length", _masked(F.substring_index("line", " ", DEPTH)))
    least = F.when(F.col("length") >= long_line, min(2, least_documents)).otherwise(least_documents)
    placed = _lines(docs, text_column).withColumn("length", length).withColumn("leaf", leaf).withColumn("least", least)
    leaves = materialize(_in_enough_texts(placed, "leaf"), "leaves")

    # Lines that few texts share need no common template, so their tokens stay behind. Most lines are
    # shared by none; the cells keep them out of the join, but for a few whose leaf shares a cell.
    cell = F.col("leaf").bitwiseAND(F.lit(CELLS - 1)).alias("cell")
    cells = leaves.groupBy(cell).agg(F.max("texts").alias("most"))
    masked = placed.select("*", cell).join(F.broadcast(cells), "cell").withColumn("masked", _masked(F.col("line"))).select(
        "doc", "size", "at", "leaf", "least", F.xxhash64("leaf", "masked").alias("whole"),
        F.when(F.col("most") >= least_documents, F.col("masked")).alias("tokens"))
    around = masked.join(leaves, "leaf").select(
        "doc", "size", "at", "leaf", "least", "whole", F.when(F.col("texts") >= least_documents, F.col("tokens")).alias("tokens"))
    lines = materialize(around.dropDuplicates(["doc", "size", "at"]), "shared-lines")

    same = F.size(F.filter(F.transform("tokens", lambda token, place: token == F.element_at("usual", place)), lambda equal: equal))
    fits = F.coalesce(same >= alike * F.size("tokens"), F.lit(False))
    ending = F.xxhash64("leaf", F.slice("tokens", -F.least(F.size("tokens"), F.lit(ENDING)), ENDING))
    sorted_once = materialize(lines.join(_usual_tokens(lines, "leaf"), "leaf", "left").select(
        "doc", "size", "at", "least", "whole", F.when(fits, F.xxhash64("leaf")).alias("template"),
        F.when(~fits, ending).alias("ending"), F.when(~fits, F.col("tokens")).alias("tokens")), "templates")
    left = sorted_once.where("template IS NULL")
    endings = _in_enough_texts(left.where("tokens IS NOT NULL"), "ending")
    again = _usual_tokens(left.join(endings, "ending", "left_semi"), "ending")
    templated = materialize(sorted_once.where("template IS NOT NULL").select("doc", "size", "at", "least", "template").union(
        left.join(again, "ending", "left").select(
            "doc", "size", "at", "least", F.when(fits, F.xxhash64("ending")).otherwise(F.col("whole")))), "lines-by-template")

    held = templated.select("template", "least", "doc").distinct()
    frequent = _in_enough_texts(held, "template")
    shared = materialize(held.join(frequent, "template", "left_semi"), "texts-by-template")
    sketches = materialize(_sketches(docs, text_column, shared.select("doc").distinct()), "sketches")
    apart = materialize(_apart(shared, _bands(sketches)), "unrelated")
    counted = apart.groupBy("template").agg(F.count("*").alias("unrelated"), F.min("doc").alias("first"))
    many = counted.where(F.col("unrelated") >= least_documents).select("template")
    # Only long lines are left here with fewer texts: a handful for each template.
    long_ones = held.where(F.col("least") < least_documents).select("template").distinct()
    few = counted.where((F.col("unrelated") >= 2) & (F.col("unrelated") < least_documents)).join(long_ones, "template", "left_semi")
    recurring = many.union(_unlike(apart.join(few, "template"), sketches))
    return templated.join(recurring, "template", "left_semi").groupBy("doc", "size").agg(
        F.sort_array(F.collect_set("at")).alias("dropped"))


def drop_boilerplate(docs: DataFrame, text_column: str = "text", result: str = "dropped_lines", **rules: float) -> DataFrame:
    """Return `docs` without its boilerplate lines, and their numbers from 0 in `result`.

    `rules` are those of :func:`find_boilerplate`. Every row stays, also one that loses all
    its lines; its text is then empty. Lines without a word are never dropped. NULL texts
    stay NULL. Repeated rows count as one document and lose the same lines. A column already
    called `result` is replaced.
    """
    found = materialize(find_boilerplate(docs, text_column, **rules), "boilerplate").withColumnsRenamed(
        {"doc": "_doc", "size": "_size", "dropped": "_dropped"})
    text = F.col(text_column)
    # The same plan at every size: what was found grows with the corpus.
    joined = docs.drop(result).join(found.hint("merge"), (F.xxhash64(text) == F.col("_doc")) & (F.length(text) == F.col("_size")), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_dropped", at)), "\n")
    return joined.withColumn(text_column, F.when(F.col("_dropped").isNull(), text).otherwise(left)).withColumn(
        result, F.coalesce("_dropped", F.array().cast("array<int>"))).drop("_doc", "_size", "_dropped")
