"""Exact deduplication that stays even when a few texts fill much of the corpus.

Equal texts have equal digests. A Misra-Gries pass names the few digests that may
be frequent; their exact counts decide which are, and those winners are broadcast,
so rows of the largest groups settle where they lie. All other digests are rare
enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.common import SPACES, broadcast_if_few, settled

#: A digest is frequent if it has more than this share of the rows; so at most its inverse are broadcast.
FREQUENT = 1e-3
#: Rows of (digest, id) that may be broadcast: under 100 bytes each.
FEW = 100_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def _place() -> Column:
    """Orders the rows of one text: by id, null ids last, repeats of an id by where they were read."""
    return F.struct(F.col("id").isNull().alias("none"), "id", "row_no")


def frequent_keys(rows: DataFrame) -> DataFrame:
    """The ``key`` values that more than FREQUENT of all rows have, with ``first`` (their row that stays) and ``n``."""
    suspects = rows.select("key").stat.freqItems(["key"], FREQUENT).select(F.explode("key_freqItems").alias("key"))
    total = rows.count()
    return settled(rows.join(F.broadcast(suspects), "key").groupBy("key")
                   .agg(F.min(_place()).alias("first"), F.count("*").alias("n")).where(F.col("n") > FREQUENT * total))


def numbered(keys: DataFrame) -> DataFrame:
    """Settle (``id``, ``key``) rows with a number for each, so that repeated rows can be told apart."""
    return settled(keys.select("id", "key", F.monotonically_increasing_id().alias("row_no")))


def group_copies(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``first``, ``n``, ``kept`` and ``again`` to each numbered row.

    Of rows with equal keys the one with the smallest id stays, null ids last. If it
    is repeated under one id, one of the repeats stays; ``again`` marks the others.
    """
    same = Window.partitionBy("key")
    frequent = rows.join(F.broadcast(winners), "key").select("id", "key", "row_no", "first", "n")
    others = (rows.join(F.broadcast(winners.select("key")), "key", "left_anti")
              .select("id", "key", "row_no", F.min(_place()).over(same).alias("first"), F.count("*").over(same).alias("n")))
    kept = F.col("row_no") == F.col("first.row_no")
    return frequent.union(others).withColumns(
        {"kept": kept, "again": ~kept & F.col("id").eqNullSafe(F.col("first.id"))})


def copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document, dropped ones too: which document stays for it, and how many share its text."""
    rows = numbered(docs.select(F.col(f"`{id_col}`").alias("id"), text_digest(F.col(f"`{text_col}`")).alias("key")))
    return group_copies(rows, frequent_keys(rows)).select(
        F.col("id").alias("doc_id"), F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"), "kept",
        F.col("key").alias("text_sha256"))


def one_of_repeats(rows: DataFrame, repeated: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows of each ``keys`` listed in ``repeated`` from 1 as ``copy_no``; all others are 1.

    Only the listed rows are shuffled, and without any the rows are read once.
    """
    if repeated.isEmpty():
        return rows.withColumn("copy_no", F.lit(1))
    repeated = broadcast_if_few(repeated, FEW)
    same = [rows[k].eqNullSafe(repeated[k]) for k in keys]
    numbered = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    return (rows.join(repeated, same, "left_anti").withColumn("copy_no", F.lit(1))
            .union(rows.join(repeated, same, "left_semi").withColumn("copy_no", numbered)))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text an earlier one has; all columns stay.

    Copies of frequent texts go before anything is shuffled.
    """
    texts = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("id"),
                        text_digest(F.col(f"`{text_col}`")).alias("key"))
    rows = numbered(texts.select("id", "key"))
    winners = frequent_keys(rows)
    dropped = settled(group_copies(rows, winners).where("not kept").select("id", "key", "again"))
    stays = winners.select("key", F.col("first.id").alias("first_id"), F.lit(True).alias("hot"))
    left = (texts.join(F.broadcast(stays), "key", "left").where("hot is null or id <=> first_id").select("row", "id", "key"))
    losers = broadcast_if_few(
        dropped.where("not again").join(F.broadcast(winners.select("key")), "key", "left_anti").select("id", "key").distinct(), FEW)
    left = left.join(losers, (left["key"] == losers["key"]) & left["id"].eqNullSafe(losers["id"]), "left_anti")
    repeats = dropped.where("again").select("id", "key").distinct()
    return one_of_repeats(left, repeats, ["id", "key"]).where("copy_no = 1").select("row.*")
