"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; its members are the conversations that begin with
it. Conversations that are alike as a whole become one weighted sequence first, so a
conversation copied a million times is followed once. Sequences that begin another one are told
from leaves by an anti-join, and the weighted prefixes of all sequences add up to the nodes.

Prefixes are compared by 128 bits of hashes: each turn is hashed with its depth, and a running
XOR joins them. Sums over subtrees need no walk through the tree. Every sequence adds up its own
path, and a node's smallest sequence alone counts what belongs to the node rather than to its
members.

Defined results: turns are ordered by `turn`, NULL first, then role and the MD5 of the text; a
NULL role or text is empty; rows without `conv_id` belong to no conversation and are left out;
other columns are ignored; without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careloom.llm.digests import joined_sha256
from careloom.llm.scratch import materialize

NODE = ["depth", "one", "two"]
# A node with at least this share of all nodes below it is looked up by broadcast: at most as many.
POPULAR = 1000
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and depth, from 0, with the hash of the turns so far."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.unhex(F.md5(text)).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    starts = ids.where("conv_id IS NOT NULL").distinct().select(
        "conv_id", F.lit(0).alias("kind"), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "digest")],
        F.lit(0).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "role", "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.unionByName(rows).withColumn("depth", F.row_number().over(order) - 1)
    for seed, name in enumerate(["one", "two"], 1):
        turn = F.when(F.col("kind") == 1, F.xxhash64(F.lit(seed), "depth", "role", "digest")).otherwise(0)
        numbered = numbered.withColumn(f"turn_{name}", turn)
    return numbered.select(
        "conv_id", "depth", "bytes", F.lead("depth").over(order).isNull().alias("is_end"), "turn_one", "turn_two",
        F.bit_xor("turn_one").over(so_far).alias("one"), F.bit_xor("turn_two").over(so_far).alias("two"))


def _ends(ends: DataFrame) -> DataFrame:
    """The hash of the ids, in order, of the conversations that end at each node.

    Ids are first joined in blocks of 65,536 possible values, so that a list of any length
    passes through its last task as few rows.
    """
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return joined_sha256(blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block"), NODE, "ids", ",")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """`nodes` with `parent_conv_id`, the smallest member of the node above.

    Mostly that is the node's own smallest member. Where another conversation is smaller above,
    the parent is looked up; parents of very many nodes are few and go by broadcast.
    """
    own = nodes.where("depth = 0 OR depth > first_depth").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    above = nodes.select(F.col("depth").alias("_depth"), F.col("one").alias("_one"), F.col("two").alias("_two"),
                         F.col("conv_id").alias("parent_conv_id"), "n_children")
    match = (F.col("_depth") == F.col("depth") - 1) & (F.col("_one") == F.col("parent_one")) & (F.col("_two") == F.col("parent_two"))
    sought = nodes.where("depth > 0 AND depth = first_depth")
    popular = F.col("n_children") * POPULAR >= nodes.count()
    extra = ["_depth", "_one", "_two"]
    tried = sought.join(F.broadcast(above.where(popular).drop("n_children")), match, "left").drop(*extra)
    rest = tried.where("parent_conv_id IS NULL").drop("parent_conv_id").join(above.where(~popular).drop("n_children"), match).drop(*extra)
    return own.unionByName(tried.where("parent_conv_id IS NOT NULL")).unionByName(rest)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of the conversations in `turns` (`conv_id, turn, role, text`).

    A node is named by its smallest member `conv_id` and its `depth`: its last text is that
    conversation's turn at that depth. `conversations` may name further ids, of conversations
    without turns. Columns: `parent_conv_id`; `n_convs` members; `n_children`; `n_leaves` in the
    subtree; `saved_tokens`, the UTF-8 bytes that the subtree saves by holding shared turns once;
    `ends_sha256`, the hash of the comma-joined ids of conversations that end here.
    """
    steps = materialize(_prefixes(turns, conversations), "conversation-prefixes")
    ends = steps.where("is_end")
    sequences = materialize(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    parents = [F.col(n).bitwiseXOR(F.col(f"turn_{n}")).alias(f"parent_{n}") for n in ("one", "two")]
    paths = materialize(
        steps.select("conv_id", "bytes", *NODE, *parents).join(
            sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id"), "sequence-prefixes")

    inner = paths.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent_one").alias("one"),
                                            F.col("parent_two").alias("two")).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The nodes of which a sequence is the smallest member are the last ones of its path.
    firsts = (paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"))
              .groupBy("conv_id").agg(F.min("depth").alias("first_depth")))
    marked = paths.join(leaves, "conv_id", "left").join(firsts, "conv_id", "left")

    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = marked.select(
        "*", F.sum("bytes").over(below).alias("path_bytes"),
        F.sum(F.when(F.col("depth") >= F.col("first_depth"), F.col("bytes")).otherwise(0)).over(below).alias("node_bytes"))
    child = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("first_depth"))
    nodes = materialize(summed.groupBy(*NODE, "parent_one", "parent_two").agg(
        F.min(F.struct("conv_id", "first_depth")).alias("smallest"), F.sum("weight").alias("n_convs"),
        F.count_if(child).alias("n_children"), F.count("leaf").alias("n_leaves"),
        (F.sum(F.col("weight") * F.col("path_bytes")) - F.sum("node_bytes")).alias("saved_tokens"),
    ).select("*", "smallest.*").drop("smallest"), "trie-nodes")

    return _with_parents(nodes).join(_ends(ends), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
