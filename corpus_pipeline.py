"""From raw documents to packed training sequences, one operator after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written before the
next stage reads it. All but the last return the columns of documents, with the content of
further columns unchanged. Repeated rows are treated alike; documents without text have no words,
so the quality rules drop them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import decontaminate, line_templates, near_dedup, packing, quality_rules
from careloom.llm.scratch import materialize


# Columns that the stages know; all others travel through a stage in one struct, out of reach of
# the names that it uses.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """`stage` for documents with further columns, whatever these are called."""
    @functools.wraps(stage)
    def sheltered(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in KNOWN]
        if not others:
            return stage(spark, docs, folder)
        packed = docs.select(*[c for c in docs.columns if c in KNOWN], F.struct(*others).alias("_others"))
        return stage(spark, packed, folder).select([F.col(f"_others.{c}").alias(c) if c in others else F.col(c) for c in docs.columns])
    return sheltered


@keeping_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    measured = materialize(quality_rules.measure(docs, ["doc_id", "lang"]), "measured")
    cutoffs = quality_rules.learn_cutoffs(measured, labels)
    return quality_rules.judge(quality_rules.measure(docs), cutoffs).where("kept").select(docs.columns)


@keeping_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents; the documents stay."""
    cleaned = line_templates.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs).select(docs.columns)


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.find_contamination(docs, items).where("size(contamination.item_ids) = 0").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
