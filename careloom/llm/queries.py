"""The corpus operators applied to a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import (
    decontaminate,
    language_id,
    line_templates,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality_rules,
    repeated_bytes,
    secrets,
)
from careloom.llm.scratch import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with what the rules measured."""
    measured = materialize(quality_rules.measure(_table(spark, folder, "documents"), ["doc_id", "lang"]), "measured")
    cutoffs = quality_rules.learn_cutoffs(measured, _table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontaminate.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    hits = F.aggregate(F.zip_with("contamination.hit_starts", "contamination.hit_ends", lambda a, b: (b - a).cast("long")),
                       F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "contamination.n_words", hits.alias("n_hit"), F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.item_ids"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every document piece in training sequences of 2,048 ids."""
    return packing.pack(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by word counts and by the attention model."""
    return lm_scoring.score_texts(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.summary(personal_data.find_personal_data(_table(spark, folder, "documents")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    return secrets.summary(secrets.find_secrets(_table(spark, folder, "documents")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    cleaned = line_templates.drop_boilerplate(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "dropped_lines", F.size("dropped_lines").cast("long").alias("n_dropped"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, learned from the documents."""
    return language_id.identify_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stays once passages of 400 repeated bytes are gone."""
    return repeated_bytes.remove_repeats(_table(spark, folder, "documents")).drop("kept_bytes")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    measured = materialize(mixing.measure(_table(spark, folder, "documents"), ["doc_id"]), "mix-sizes")
    mixed = mixing.apply_plan(measured, mixing.plan_mix(measured))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
