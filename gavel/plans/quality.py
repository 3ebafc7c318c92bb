"""Market quantiles, a stand-in price predictor with its holdout quality, and data-quality reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.normalize import minmax, robust_minmax
from gavel.operators.quantiles import column_quantiles
from gavel.plans.lots import lot_table, priced_sales
from gavel.plans.splits import temporal_split


def price_quantiles(t: Mapping[str, DataFrame], ps=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Exact interpolated quantiles of all hammer prices, from a distributed sort."""
    lots = lot_table(t).select("final_price")
    values = column_quantiles(lots, "final_price", list(ps))
    spark = lots.sparkSession
    schema = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame([(float(p), v) for p, v in zip(ps, values)], schema)


def approx_price_quantiles(t: Mapping[str, DataFrame], ps=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Per house: approximate quantiles of hammer price from a mergeable sketch.

    The rank error is at most 1 / accuracy of the house's lots, and the sketch
    has a bounded size however many lots a house holds.
    """
    lots = lot_table(t).filter(F.col("auction_house_id").isNotNull() & F.col("final_price").isNotNull())
    qs = F.percentile_approx("final_price", F.array(*[F.lit(p) for p in ps]), accuracy)
    agg = lots.groupBy("auction_house_id").agg(F.count("*").alias("lots"), qs.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("value"))
    return (agg.select("auction_house_id", "lots", F.explode(pairs).alias("_pv"))
            .select("auction_house_id", F.col("_pv.p").alias("p"), "lots", F.col("_pv.value").alias("value")))


def house_mean_predictions(t: Mapping[str, DataFrame], end_year: int = 2019) -> DataFrame:
    """Test sales with a stand-in prediction: the training mean log price of the same house.

    Houses without training sales fall back to the mean over all training sales.
    """
    s = temporal_split(priced_sales(t), end_year, check=False).withColumn("y", F.log1p("final_price"))
    train = s.filter(F.col("stage") == "train")
    by_house = train.groupBy("auction_house_id").agg(F.avg("y").alias("_house_mean"))
    overall = train.select(F.avg("y")).scalar()
    test = s.filter(F.col("stage") == "test").join(by_house, "auction_house_id", "left")
    return test.withColumn("pred", F.coalesce(F.col("_house_mean"), overall)).drop("_house_mean")


def regression_metrics(preds: DataFrame, y: str = "y", pred: str = "pred", price: str = "final_price") -> DataFrame:
    """MAE, R squared and the share within 20% of the price, in one aggregate."""
    mean_y = preds.select(F.avg(y)).scalar()
    err = F.col(y) - F.col(pred)
    within = F.abs(F.expm1(F.col(pred)) - F.col(price)) / F.greatest(F.col(price), F.lit(1e-6)) <= 0.2
    return preds.agg(
        F.count("*").alias("n"),
        F.avg(F.abs(err)).alias("mae_log"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum((F.col(y) - mean_y) * (F.col(y) - mean_y)))).alias("r2_log"),
        F.avg(within.cast("double")).alias("within_20"))


def baseline_metrics(t: Mapping[str, DataFrame], end_year: int = 2019) -> DataFrame:
    s = temporal_split(priced_sales(t), end_year, check=False)
    n_train = s.filter(F.col("stage") == "train").select(F.count("*")).scalar()
    m = regression_metrics(house_mean_predictions(t, end_year))
    return m.select(n_train.alias("n_train"), F.col("n").alias("n_test"), "mae_log", "r2_log", "within_20")


def interval_calibration(t: Mapping[str, DataFrame], alpha: float = 0.2, end_year: int = 2019) -> DataFrame:
    """Half-width q of a 1 - alpha log-price interval: the 1 - alpha quantile of |residual|."""
    p = house_mean_predictions(t, end_year)
    p = p.withColumn("_r", F.abs(F.col("y") - F.col("pred")))
    q, = column_quantiles(p, "_r", [1.0 - alpha])
    return p.agg(F.count("*").alias("n_test"), F.avg("_r").alias("mean_abs")).select(
        "n_test", F.lit(q).cast("double").alias("q"), "mean_abs", F.exp(F.lit(q).cast("double")).alias("factor"))


def residual_table(preds: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    """Per test sale: true and predicted log price and price, relative error, worst first."""
    price_true = F.expm1(F.col(y))
    price_pred = F.expm1(F.col(pred))
    out = preds.select("bid_data_id", "artwork_id", "auction_id", "sale_date",
                       F.col(y).alias("y_true_log"), F.col(pred).alias("y_pred_log"),
                       price_true.alias("price_true"), price_pred.alias("price_pred"))
    out = out.withColumn("pct_error", F.abs(F.col("price_pred") - F.col("price_true"))
                         / F.greatest(F.col("price_true"), F.lit(1e-6)))
    return out.orderBy(F.col("pct_error").desc(), F.col("bid_data_id").asc())


def baseline_residual_table(t: Mapping[str, DataFrame], end_year: int = 2019) -> DataFrame:
    return residual_table(house_mean_predictions(t, end_year))


def join_coverage(t: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct keys per input, and rows left after each successive inner join.

    The joined row counts are sums of products of per-key row counts, so copies
    and repeated keys are counted without materialising the joined rows.
    """
    b = t["bid_data"].groupBy("auction_id").agg(F.count("*").alias("nb"))
    a = t["auctions"].groupBy("auction_id", "artwork_id", "auction_house_id").agg(F.count("*").alias("na"))
    w = t["artworks"].groupBy("artwork_id", "artist_id").agg(F.count("*").alias("nw"))
    r = t["artists"].groupBy("artist_id").agg(F.count("*").alias("nr"))
    h = t["houses"].groupBy("auction_house_id").agg(F.count("*").alias("nh"))
    s2 = b.join(a, "auction_id", "inner").withColumn("m2", F.col("nb") * F.col("na"))
    s3 = s2.join(w, "artwork_id", "inner").withColumn("m3", F.col("m2") * F.col("nw"))
    s4 = s3.join(r, "artist_id", "inner").withColumn("m4", F.col("m3") * F.col("nr"))
    s5 = s4.join(h, "auction_house_id", "inner").withColumn("m5", F.col("m4") * F.col("nh"))
    sums = {
        1: t["bid_data"].select(F.count("*")).scalar(),
        2: s2.select(F.coalesce(F.sum("m2"), F.lit(0))).scalar(),
        3: s3.select(F.coalesce(F.sum("m3"), F.lit(0))).scalar(),
        4: s4.select(F.coalesce(F.sum("m4"), F.lit(0))).scalar(),
        5: s5.select(F.coalesce(F.sum("m5"), F.lit(0))).scalar(),
    }
    steps = [(1, "bid_data", "auction_id"), (2, "auctions", "auction_id"), (3, "artworks", "artwork_id"),
             (4, "artists", "artist_id"), (5, "houses", "auction_house_id")]
    parts = []
    for step, table, key in steps:
        df = t[table]
        parts.append(df.agg(F.count("*").alias("rows"), F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(step).cast("long").alias("step"), F.lit(table).alias("input"), "rows", "distinct_keys",
            sums[step].cast("long").alias("rows_after_join")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insurance_normalization(t: Mapping[str, DataFrame]) -> DataFrame:
    """Plain and winsorised min-max scaling of insurance values over all artworks."""
    a = t["artworks"].select("artwork_id", "insurance_value")
    return a.select("artwork_id", minmax(a, "insurance_value").alias("mm"),
                    robust_minmax(a, "insurance_value").alias("wn"))
