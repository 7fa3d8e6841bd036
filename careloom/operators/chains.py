"""Heads of chains in which every row may name one parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.sources.scratch import discard, materialize


def chain_heads(parents: DataFrame) -> DataFrame:
    """The head of each chain: ``node, head`` for the distinct ``node, parent`` rows given.

    Parents are followed up to the first one that has no parent itself. Where they run in a
    circle, the circle's smallest id is the head. Each round doubles the steps taken, so a
    chain of n rows needs about log2(n) joins.
    """
    # `low` is the smallest id on the way from the node up to, but without, `to`.
    table = materialize(parents.select("node", F.col("parent").alias("to"), F.col("node").alias("low")), "chain-links")
    links = table
    before = None
    while True:
        above = links.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("low").alias("low_above"))
        stepped = materialize(links.join(above, "to", "left").select(
            "node", F.coalesce("further", "to").alias("to"), F.least("low", "low_above").alias("low"),
            F.col("further").isNotNull().alias("open"), (F.col("low_above") < F.col("low")).alias("lower")), "chain-links")
        discard(table)
        table = stepped
        state = stepped.where("open").agg(
            F.count("*").alias("open"), F.count_distinct("to").alias("ends"), F.count_if("lower").alias("lower")).first()
        links = stepped.select("node", "to", "low")
        if state.open == 0:
            return links.select("node", F.col("to").alias("head"))
        # Rows that stay open in a round never reach an end: all of them lead into circles. Once
        # their ends no longer get fewer, these are the circles' own rows.
        if state.lower == 0 and before == (state.open, state.ends):
            circles = links.select(F.col("node").alias("to"), F.col("low").alias("smallest"))
            return links.join(circles, "to", "left").select("node", F.coalesce("smallest", "to").alias("head"))
        before = (state.open, state.ends)
