"""The operators applied to a folder of tables; each job takes ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import bpe, exact, extraction, histogram_packing, packing, pii, quality, secrets, simhash, toxicity, warc, whitening
from gavel.llm.common import broadcast_if_few, settled
from gavel.llm.layouts import labelled_pages
from gavel.session import run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return _read(spark, folder, "labels").where("quality = 1").select("doc_id")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which credentials does each document leak, and where?"""
    return secrets.report(_read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same text? One row per document with its component."""
    return simhash.near_copies(_read(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share their text but for white space, and which of them stays?"""
    return exact.copies(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence does each piece of a document go to? Copies and near copies of a text never share one."""
    docs = _read(spark, folder, "documents").withColumn("text_key", F.xxhash64("text"))
    # Clusters depend on the text alone, so repeated and missing document ids do no harm.
    found = simhash.near_copies(docs, id_col="text_key")
    clusters = settled(found.groupBy(F.col("doc_id").alias("text_key")).agg(F.min("component_id").alias("cluster")))
    return packing.pack_documents(docs.join(broadcast_if_few(clusters, 1_000_000), "text_key", "left"), cluster_col="cluster")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Which sequence of 8192 characters does each piece of a document go to, if only equal pieces must be kept apart?"""
    return packing.pack_pieces(_read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic is each document, as the labelled ones teach?"""
    return toxicity.score_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which e-mail and IP addresses, card and phone numbers does each document hold, and where?"""
    return pii.report(_read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on?"""
    return quality.report(_read(spark, folder, "documents"), trusted_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is the main text of each web page?"""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.main_text(pages, extraction.train(labelled_pages())).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list every capture in the order of URL and time."""
    archives = run_dir(spark, "archives")
    warc.write_archives(_read(spark, folder, "pages"), archives, crawled_at="2025-01-01T00:00:00Z")
    return warc.capture_index(warc.read_runs(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "place")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens has each document, and does decoding them give the text back?

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.round_trip(_read(spark, folder, "documents"), ranks)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each embedding lie on the four directions that embeddings differ in most, in equal units?"""
    return whitening.whiten(_read(spark, folder, "embeddings"))


def filled_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which training sequence of 4096 tokens does each piece of a document go to, so that little is padded?

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return histogram_packing.pack(_read(spark, folder, "documents"), file.read())
