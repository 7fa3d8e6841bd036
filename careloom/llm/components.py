"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.llm.scratch import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns ``a`` and ``b``) with its component's least node.

    Every node hooks onto its least neighbour, chains of hooks are halved until they are
    flat, and the graph shrinks to the edges between what is left. Stars take one pass and
    long chains a logarithmic number; nothing is gathered in one place.
    """
    labels = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("component")), "hooks")
        while True:
            above = hooks.select(F.col("node").alias("component"), F.col("component").alias("above"))
            jumped = hooks.join(above, "component").select("node", "component", "above")
            if jumped.where("component <> above").isEmpty():
                break
            hooks = materialize(jumped.select("node", F.col("above").alias("component")), "hooks")
        if labels is None:
            labels = hooks
        else:
            moved = hooks.select(F.col("node").alias("component"), F.col("component").alias("above"))
            labels = materialize(labels.join(moved, "component", "left").select(
                "node", F.coalesce("above", "component").alias("component")), "labels")
        of_a = hooks.select(F.col("node").alias("a"), F.col("component").alias("of_a"))
        of_b = hooks.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
        edges = materialize(edges.join(of_a, "a").join(of_b, "b").where("of_a <> of_b").select(
            F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return labels
