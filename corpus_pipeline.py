"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.llm import corpus
from slotmetrics.llm.lines import drop_boilerplate_lines
from slotmetrics.llm.packing import pack_documents
from slotmetrics.llm.quality import score_quality
from slotmetrics.llm.simhash import near_duplicates
from slotmetrics.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    scored = score_quality(docs, corpus.quality_model(spark, docs, sf_dir), column="quality_score")
    return scored.where(F.col("quality_score") >= corpus.QUALITY_THRESHOLD).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that over one in 200 of their source's documents carry."""
    cut = drop_boilerplate_lines(docs, "source").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Rows are stored with their numbers, so that they keep them when they are read again.
    """
    folder = fresh_dir(spark, "numbered-documents")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    first = near_duplicates(rows, "row", "doc.text", words=3, most=2).where("id = component").select(F.col("id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that follows the target shares of sources, languages and topics."""
    return corpus.mixed(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in training sequences."""
    return pack_documents(docs, "doc_id", corpus.tokenizer_path("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("mixing sources", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each stored in the shared folder and read by the next."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
