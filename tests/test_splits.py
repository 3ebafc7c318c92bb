import pytest
from pyspark.sql import functions as F

from gavel import jobs
from gavel.plans import splits
from gavel.sources import load_tables
from tests.conftest import data_root


def test_artwork_split_is_exact_and_stable(spark):
    root = data_root("sf0.001")
    got = jobs.artwork_holdout_split(spark, root)
    n = got.count()
    assert got.filter(F.col("stage") == "test").count() == int(0.2 * n)
    assert got.select("artwork_id").distinct().count() == n
    # The same seed gives the same members whatever the partitioning.
    t = load_tables(spark, root)
    keys = t["auctions"].select("artwork_id").repartition(3)
    a = {r["artwork_id"]: r["stage"] for r in splits.exact_share_split(keys, "artwork_id", 42, 0.2, "test", "train").collect()}
    b = {r["artwork_id"]: r["stage"] for r in
         splits.exact_share_split(keys.repartition(7), "artwork_id", 42, 0.2, "test", "train").collect()}
    assert a == b
    c = {r["artwork_id"]: r["stage"] for r in splits.exact_share_split(keys, "artwork_id", 7, 0.2, "test", "train").collect()}
    assert a != c


def test_artist_split_sizes(spark):
    rows = [(f"A{i}",) for i in range(11)] + [(None,), ("A1",)]
    df = spark.createDataFrame(rows, "artist_id string")
    got = splits.exact_share_split(df, "artist_id", 42, 0.8, "train", "test", at_least_one=True)
    assert got.filter(F.col("stage") == "train").count() == 8
    one = splits.exact_share_split(spark.createDataFrame([("A",)], "artist_id string"), "artist_id", 42, 0.8,
                                   "train", "test", at_least_one=True)
    assert [r["stage"] for r in one.collect()] == ["train"]


def test_kfold_sizes_differ_by_at_most_one(spark):
    got = jobs.kfold_assignment(spark, data_root("sf0.001"))
    sizes = [r["count"] for r in got.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_temporal_split_fails_on_empty_side(spark):
    rows = [("b1", "2018-01-02"), ("b2", "2019-05-05")]
    df = spark.createDataFrame(rows, "bid_data_id string, d string").select(
        "bid_data_id", F.to_date("d").alias("sale_date"))
    with pytest.raises(splits.EmptySplitError):
        splits.temporal_split(df, 2019)


def test_approx_quantiles_rank_error_within_one_percent(spark):
    root = data_root("sf0.01")
    got = jobs.approx_price_quantiles(spark, root).toPandas()
    lots = jobs.lot_outcomes(spark, root).select("bid_data_id", "auction_house_id")
    prices = (spark.read.parquet(f"{root}/bid_data.parquet").dropDuplicates(["bid_data_id"])
              .join(lots, "bid_data_id").filter(F.col("final_price").isNotNull()
                                                & F.col("auction_house_id").isNotNull()).toPandas())
    for _, r in got.iterrows():
        vals = sorted(prices.loc[prices["auction_house_id"] == r["auction_house_id"], "final_price"])
        n = len(vals)
        assert r["lots"] == n
        lo = sum(v < r["value"] for v in vals)
        hi = sum(v <= r["value"] for v in vals)
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
