"""The stages from raw documents to packed sequences, over tables with nulls and repeats."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_every_stage_takes_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    source = spark.read.parquet(f"{root}/documents.parquet")
    # Made-up rows: repeats, nulls in every column, and a very long text.
    odd = [(None, None, None, None, None), (5, "a b c " * 40_000, None, "src1", 240_000), (7, "", "en", None, 0)]
    docs = source.unionByName(source.limit(20)).union(spark.createDataFrame(odd, source.schema)).checkpoint()
    counts, sizes = [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, root).checkpoint()
        counts.append(after.count())
        if name != "packing":
            assert after.columns == source.columns
            sizes[name] = after.agg(F.sum(F.octet_length("text"))).first()[0]
        docs, before = after, docs
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0 and counts[4] > 0
    assert sizes["mixing sources"] == pytest.approx(sizes["SimHash near-dedup"], rel=0.1)
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_empty_documents_and_labels_give_no_rows(spark, data_dir, scratch):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_run_stores_every_stage(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 0
