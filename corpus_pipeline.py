"""From raw documents to training sequences, in stages that each write what they keep.

Every stage is a function of the session, the documents left by the stage before it
and the folder of tables. A stage reads its input from Parquet, so a run that is
stopped goes on after the last finished stage when called again by its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.llm import exact, packing, quality, secrets, simhash
from gavel.llm.jobs import trusted_documents
from gavel.plans.valuations import stage as finished_or_built
from gavel.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, trusted_documents(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly equal texts, keep the one with the smallest id."""
    return simhash.drop_near_copies(docs, words=3, max_bits=2)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Join the documents to training sequences: ``sequence_id``, ``doc_ids``, ``text`` and ``n_chars``."""
    return packing.training_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last one's result.

    With a ``run_id``, stages that an earlier run of that name finished are not run again.
    """
    folder = run_dir(spark, "corpus", run_id)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = finished_or_built(spark, folder, str(number), lambda stage=stage, docs=docs: stage(spark, docs, sf_dir))
    return docs
