"""Corpus jobs over the stored tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotmetrics.llm.language import fit_text_model, identify_languages
from slotmetrics.llm.lines import drop_boilerplate_lines
from slotmetrics.llm.mixing import mix_documents, tempered_shares
from slotmetrics.llm.nearest import largest_inner_products
from slotmetrics.llm.packing import pack_documents
from slotmetrics.llm.phrases import collocations, frequent_phrases
from slotmetrics.llm.quality import QualityModel, fit_quality, score_quality
from slotmetrics.llm.repeats import remove_repeats
from slotmetrics.llm.runs import collapse_runs, strongest_run
from slotmetrics.llm.simhash import near_duplicates
from slotmetrics.llm.token_counts import section_token_counts
from slotmetrics.llm.toxicity import fit_toxicity, score_toxicity
from slotmetrics.session import cut_lineage
from slotmetrics.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
MIX_POWER = 0.9
_HOST = r"^\w+://(?:[^/@]*@)?([^/:?#]+)"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def numbered_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table with ``row``, a number that each row keeps whenever the files are read.

    Spark splits files by the cores it has at the time, so numbers counted along the partitions
    would change if an executor came or went between two reads. These come from the row's file and
    its place there. The list of files is sent to all tasks; Spark lists them in one place anyway.
    """
    table = read_table(spark, root, name).select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    numbered = table.select("file_path").distinct().withColumn("file", F.row_number().over(Window.orderBy("file_path")).cast("long"))
    row = F.shiftleft("file", 40) + F.col("row_index")
    return table.join(F.broadcast(cut_lineage(numbered)), "file_path").withColumn("row", row).drop("file_path", "file", "row_index")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats in strings of 400 bytes, and the rest with its digest.

    A character that was cut in the middle shows as a replacement character in ``text``.
    """
    docs = remove_repeats(numbered_table(spark, root, "documents").select("row", "doc_id", "text"), row="row")
    lengths = F.transform("repeats", lambda r: r["end"] - r["start"])
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def tokens_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    docs = read_table(spark, root, "documents").select("doc_id", F.split("text", r"(?<=\n)").alias("lines"))
    return section_token_counts(docs, "doc_id", "lines", tokenizer_path("byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings nearest by inner product to each hundredth one, in steps of 1/1024."""
    finite = F.expr("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(F.lit(1024.0) * x.cast("double")))
    vectors = read_table(spark, root, "embeddings").where(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return largest_inner_products(vectors, vectors.where("id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least document it is linked to."""
    found = near_duplicates(read_table(spark, root, "documents"), "doc_id", words=3, most=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def site_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that over one in 200 of their source's documents carry."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, "source")


def page_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """The text lines of web pages without those that over one in 200 pages of their host carry.

    Each block of a page is a line; tags within a line, such as links, leave no trace.
    """
    text = F.regexp_replace("html", r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>|</?(a|abbr|b|code|em|font|i|mark|small|span|strong|sub|sup|u)\b[^>]*>", "")
    lines = F.transform(F.split(F.regexp_replace(text, "<[^>]*>", "\n"), "\n"), lambda line: F.trim(line))
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    pages = read_table(spark, root, "pages").select("page_id", F.when(host != "", host).alias("host"), F.array_join(F.filter(lines, lambda line: line != ""), "\n").alias("text"))
    return drop_boilerplate_lines(pages, "host")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), "doc_id", tokenizer_path("word_bpe_49k.json"))
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def text_form(text: Column) -> Column:
    """A rough topic: tables and lists, short notes, articles or long reads."""
    size = F.octet_length(text)
    return F.when(text.contains(" | "), "table").when(size < 500, "note").when(size < 5000, "article").otherwise("long read")


def mixed(docs: DataFrame) -> DataFrame:
    """A sample of documents in which small sources, languages and topics weigh a little more.

    Documents without a topic column are told apart by the form of their text. A token counts as four bytes. Each share of tokens is raised to a power just under one. The
    sample has about as many tokens as the documents: some of the small ones come more than once.
    """
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", text_form(F.col("text")))
    tokens = F.ceil(F.octet_length("text") / 4)
    budget = docs.agg(F.sum(tokens)).first()[0] or 0
    return mix_documents(docs, "doc_id", tokens, {c: tempered_shares(docs, c, tokens, MIX_POWER) for c in ("source", "lang", "topic")}, budget=budget)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for training, by copy, with the probability each was drawn with."""
    return mixed(read_table(spark, root, "documents")).select("doc_id", "source", "lang", "topic", "mix_copy", "mix_probability")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page."""
    model = fit_text_model(read_table(spark, root, "documents"), "doc_id", "text", "lang")
    host = F.regexp_extract("url", _HOST, 1)
    some = lambda column: F.when(column != "", F.lower(column))
    pages = read_table(spark, root, "pages").select(
        "page_id",
        F.regexp_replace("html", r"(?s)<script\b.*?</script>|<style\b.*?</style>|<[^>]*>", " ").alias("text"),
        some(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        some(host).alias("host"),
    )
    pages = pages.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -3)})
    return identify_languages(pages, model, "text", "declared", "suffix", "host", "domain").select("page_id", "language", "probability", "declared", "host")


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> QualityModel:
    """Learned from labelled documents outside the held-out fifth."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return fit_quality(docs, labels, "doc_id", threshold=QUALITY_THRESHOLD)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, and whether it reaches the threshold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, docs, root), column="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, the terms it rests on, and whether it reaches one half."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels, "doc_id"), "doc_id")
    terms = F.array_distinct("hits.term").alias("terms")
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), terms)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(cut_lineage(frequent_phrases(read_table(spark, root, "documents"))))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs of repeated words, the strongest of them, and digests of runs and remaining text."""
    found = collapse_runs(docs, "doc_id").withColumn("best", strongest_run("runs"))
    line = lambda run: F.concat(F.concat_ws(",", *(run[part].cast("string") for part in ("start", "length", "period"))), F.lit("\n"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
