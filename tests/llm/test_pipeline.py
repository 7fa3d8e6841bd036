from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import ODD, documents, text


def test_stages_keep_the_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    item = text(rng, 30)
    rows = [(k, text(rng, 90)) for k in range(40)]
    rows += [(50, rows[3][1]), (51, rows[4][1] + " end"), (52, text(rng, 60) + " " + item), (53, "short"), *ODD]
    folder = str(tmp_path)
    # Names that the stages use themselves.
    others = ["stratum", "cutoff", "n_words", "kept", "contamination", "dropped_lines"]
    docs = documents(spark, rows).select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in others]).drop("n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
    kept = left.collect()
    assert sorted(row.doc_id for row in kept) == list(range(40))
    assert all(row[c] == f"{c} of {row.doc_id}" for row in kept for c in others)
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(range(40))


def test_empty_tables_and_odd_rows(spark, tmp_path, data_root):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, os.path.join(data_root, "odd")).count() > 0
