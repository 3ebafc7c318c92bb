"""Train/test splits and cross-validation folds.

Seeded splits order keys by a hash of seed and key and cut at an exact count,
so the same seed and input give the same split whatever the partitioning.
Time-ordered folds number sales by a distributed global position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.ranking import global_positions, hash_positions
from gavel.plans.lots import lot_table, price_targets


class EmptySplitError(ValueError):
    pass


def temporal_split(sales: DataFrame, end_year: int = 2019, check: bool = True) -> DataFrame:
    """Dated sales with ``stage``: train up to ``end_year``, test after; undated sales dropped.

    With ``check`` the job fails when either side is empty.
    """
    dated = sales.filter(F.col("sale_date").isNotNull()).withColumn(
        "sale_year", F.year("sale_date").cast("long"))
    out = dated.withColumn("stage", F.when(F.col("sale_year") <= end_year, F.lit("train")).otherwise(F.lit("test")))
    if check:
        sizes = {r["stage"]: r["n"] for r in out.groupBy("stage").agg(F.count("*").alias("n")).collect()}
        missing = [s for s in ("train", "test") if not sizes.get(s)]
        if missing:
            raise EmptySplitError(f"temporal split up to {end_year} leaves no rows in: {', '.join(missing)}")
    return out


def temporal_split_of_targets(t: Mapping[str, DataFrame], end_year: int = 2019) -> DataFrame:
    return temporal_split(price_targets(t), end_year).select("bid_data_id", "sale_year", "stage")


def exact_share_split(keys: DataFrame, key: str, seed: int, share: float, first_stage: str,
                      other_stage: str, at_least_one: bool = False) -> DataFrame:
    """Exactly floor(share * n) keys get ``first_stage``, the rest ``other_stage``."""
    distinct = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    n = distinct.count()
    k = int(share * n + 1e-9)
    if at_least_one and n == 1:
        k = 1
    ranked = hash_positions(distinct, key, seed)
    stage = F.when(F.col("position") < k, F.lit(first_stage)).otherwise(F.lit(other_stage))
    return ranked.select(key, stage.alias("stage"))


def artwork_holdout_split(t: Mapping[str, DataFrame], seed: int = 42, share: float = 0.2) -> DataFrame:
    """A fifth of the artworks with a priced lot go to test, the rest to train."""
    priced = lot_table(t).filter(F.col("final_price") > 0).select("artwork_id")
    return exact_share_split(priced, "artwork_id", seed, share, "test", "train")


def artist_holdout_split(t: Mapping[str, DataFrame], seed: int = 42, share: float = 0.8) -> DataFrame:
    """Four fifths of the artists of artworks go to train (1 when there is one artist)."""
    return exact_share_split(t["artworks"].select("artist_id"), "artist_id", seed, share,
                             "train", "test", at_least_one=True)


def kfold_assignment(t: Mapping[str, DataFrame], seed: int = 42, k: int = 5) -> DataFrame:
    """Artworks dealt into k shuffled folds whose sizes differ by at most one."""
    works = t["artworks"].select("artwork_id").distinct()
    ranked = hash_positions(works, "artwork_id", seed)
    return ranked.select("artwork_id", (F.col("position") % k).cast("long").alias("fold"))


def expanding_folds(sales: DataFrame, k: int = 5) -> DataFrame:
    """Time-ordered folds over dated sales: fold f validates the f-th of the last k blocks.

    Sales are ordered by sale date, auction id, bid id. With n sales and
    b = n // (k + 1), fold f (1..k) validates positions n - (k + 1 - f) b up to
    n - (k - f) b and trains on everything earlier.
    """
    dated = sales.filter(F.col("sale_date").isNotNull())
    ranked = global_positions(dated, ["sale_date", "auction_id", "bid_data_id"])
    n = ranked.count()
    b = n // (k + 1)
    start = n - k * b
    if b == 0:
        fold = F.lit(None).cast("long")
    else:
        fold = F.when(F.col("position") >= start,
                      ((F.col("position") - F.lit(start)) / F.lit(b)).cast("long") + 1)
    return ranked.withColumn("validation_fold", fold)


def expanding_window_folds(t: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    return expanding_folds(price_targets(t), k).select("bid_data_id", "position", "validation_fold")
