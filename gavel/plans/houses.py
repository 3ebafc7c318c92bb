"""Auction-house scores: market score, price stability, evidence confidence, basic score.

The market score ranks houses on clearance, bidding depth, reserve premium and
recent turnover. Everything is one lazy plan: the lot table is shuffled by
auction, aggregated by house (partial aggregation first, so a house holding a
large share of lots does not overload a task), and normalised with bounds
computed as scalar subqueries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import quarter_end, recency_decay, round_even, year_end, years_between
from gavel.operators.aggregates import coef_variation
from gavel.operators.quantiles import grouped_median
from gavel.operators.normalize import materialize, minmax_many, robust_minmax_many, stability_score
from gavel.plans.lots import lot_table, with_counted_bids, with_outcomes
from gavel.sources.tables import TableSet, shared

MARKET_TIERS = [(66.6667, "Tier 1"), (33.3333, "Tier 2")]
VOLATILITY_TIERS = [(66.6667, "Low Volatility"), (33.3333, "Medium Volatility")]


def tier(score, cuts, last: str):
    """First label whose cut the score reaches (>=); null scores take the last label."""
    expr = None
    for cut, label in cuts:
        cond = F.col(score) >= F.lit(cut) if isinstance(score, str) else score >= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(last))


def house_lots(t: Mapping[str, DataFrame]) -> DataFrame:
    """Dated lots of known houses, with reserve outcomes."""
    known = t["houses"].select("auction_house_id")
    lots = lot_table(t).filter(F.col("sale_date").isNotNull())
    return with_outcomes(lots.join(known, "auction_house_id", "left_semi"))


def house_metrics(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Per house: lot counts, clearance, mean bids, median premium, depth and last sale."""
    return shared(t, f"house_metrics_{year}", lambda: _house_metrics(t, year))


def _house_metrics(t: Mapping[str, DataFrame], year: int) -> DataFrame:
    since = dt.date(year - 3, 1, 1)
    lots = house_lots(t)
    recent_price = F.when(F.col("sale_date") >= F.lit(since), F.col("final_price"))
    agg = lots.groupBy("auction_house_id").agg(
        F.count("*").alias("lots_total"),
        F.count_if(F.col("has_reserve")).alias("lots_with_reserve"),
        F.count_if(F.col("sold")).alias("lots_sold"),
        F.avg("number_of_bids").alias("avg_bids"),
        F.sum(recent_price).alias("_recent_total"),
        F.max("sale_date").alias("last_sale_date"),
    )
    prem = grouped_median(lots, ["auction_house_id"], "premium", "_median_premium")
    agg = agg.join(prem, "auction_house_id", "left")
    return agg.select(
        "auction_house_id", "lots_total", "lots_with_reserve", "lots_sold",
        F.try_divide(F.col("lots_sold").cast("double"), F.col("lots_with_reserve")).alias("clearance_rate"),
        "avg_bids",
        F.coalesce("_median_premium", F.lit(0.0)).alias("median_premium"),
        F.coalesce(F.log1p("_recent_total"), F.lit(0.0)).alias("depth_index"),
        "last_sale_date",
    )


SCORE_COLUMNS = ["auction_house_id", "lots_total", "lots_with_reserve", "lots_sold", "clearance_rate", "avg_bids",
                 "median_premium", "depth_index", "auction_house_score", "auction_house_tier"]


def house_scores(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Market score 0-100 per house with a tier.

    100 * (.30 wn(clearance) + .25 wn(avg bids) + .25 wn(median premium) + .20 wn(depth)),
    rounded half to even to 2 places. A null clearance counts 0 after scaling; a
    house without bid counts has no score and falls in the last tier.
    """
    m = house_metrics(t, year)
    wn = robust_minmax_many(m, ["clearance_rate", "avg_bids", "median_premium", "depth_index"])
    clear_n = F.coalesce(wn["clearance_rate"], F.lit(0.0))
    raw = F.lit(100.0) * (F.lit(0.30) * clear_n + F.lit(0.25) * wn["avg_bids"]
                          + F.lit(0.25) * wn["median_premium"] + F.lit(0.20) * wn["depth_index"])
    # Scaling gives 0 to every row when all houses agree, also to one without bid counts.
    scored = m.withColumn("_raw", F.when(F.col("avg_bids").isNotNull(), raw))
    return scored.select(
        "auction_house_id", "lots_total", "lots_with_reserve", "lots_sold", "clearance_rate",
        "avg_bids", "median_premium", "depth_index",
        round_even("_raw", 2).alias("auction_house_score"),
        tier(F.col("_raw"), MARKET_TIERS, "Tier 3").alias("auction_house_tier"),
    )


def quarterly_medians(lots: DataFrame, key: str, value: str = "final_price") -> DataFrame:
    """Median of ``value`` per key and observed calendar quarter of the sale."""
    keyed = lots.withColumn("quarter_end", quarter_end("sale_date"))
    series = keyed.groupBy(key, "quarter_end").agg(F.count("*").alias("lots"))
    med = grouped_median(keyed, [key, "quarter_end"], value, "q_median")
    return series.join(med, [key, "quarter_end"], "left").drop("lots")


def trailing_cv(series: DataFrame, key: str, order: str, value: str, n: int) -> DataFrame:
    """CV of ``value`` over each key's ``n`` latest observed periods, nulls dropped after.

    Returns key, used (values entering the CV) and cv. The window holds one row
    per observed period of a key, never the raw events.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    last = series.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return last.groupBy(key).agg(F.count(value).alias("used"), coef_variation(value).alias("cv"))


def house_volatility(t: Mapping[str, DataFrame]) -> DataFrame:
    """Price stability per house from the CV of its 12 latest quarterly median prices."""
    lots = house_lots(t)
    cv = materialize(trailing_cv(quarterly_medians(lots, "auction_house_id"), "auction_house_id",
                                 "quarter_end", "q_median", 12))
    raw = stability_score(cv, "cv")
    return cv.select("auction_house_id", F.col("used").alias("quarters_used"),
                     F.col("cv").alias("cv_last12"), round_even(raw, 2).alias("volatility_score"),
                     tier(raw, VOLATILITY_TIERS, "High Volatility").alias("volatility_tier"))


def house_confidence(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Evidence confidence: .6 * min(lots / 50, 1) + .4 * recency of the latest sale."""
    m = house_metrics(t, year)
    years = years_between("last_sale_date", year_end(year))
    conf = (F.lit(0.6) * F.least(F.col("lots_total") / F.lit(50.0), F.lit(1.0))
            + F.lit(0.4) * recency_decay(years))
    return m.select("auction_house_id", "lots_total", "last_sale_date",
                    round_even(conf, 3).alias("confidence"))


def house_score_table(t: Mapping[str, DataFrame], year: int, created_at: dt.datetime) -> DataFrame:
    """The published score table: every score column, stability, confidence, names, a drivers record
    and the run timestamp."""
    s = house_scores(t, year)
    v = house_volatility(t)
    c = house_confidence(t, year).select("auction_house_id", "confidence")
    names = t["houses"].select("auction_house_id", "auction_house_name", "location")
    j = s.join(v, "auction_house_id", "left").join(c, "auction_house_id", "left").join(
        names, "auction_house_id", "left")
    return j.select(
        *SCORE_COLUMNS, "volatility_score", "volatility_tier", "confidence", "auction_house_name", "location",
        F.struct("lots_total", "lots_with_reserve", "lots_sold", "clearance_rate", "avg_bids", "median_premium",
                 "depth_index", "quarters_used", "cv_last12").alias("drivers_json"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def house_report(t: TableSet, year: int, created_at: dt.datetime) -> DataFrame:
    """House scores as they are shown to readers: rounded, with name and place, on bid counts filled from individual bids.

    ``depth_index`` is scaled to 0..1 here. ``drivers_json`` keeps the unrounded inputs.
    """
    t = with_counted_bids(t)
    metrics = house_metrics(t, year)
    depth = metrics.select("auction_house_id", robust_minmax_many(metrics, ["depth_index"])["depth_index"].alias("_depth"))
    j = (house_scores(t, year).join(depth, "auction_house_id").join(house_volatility(t), "auction_house_id", "left")
         .join(house_confidence(t, year).select("auction_house_id", "confidence"), "auction_house_id", "left")
         .join(t["houses"].select("auction_house_id", "auction_house_name", "location"), "auction_house_id", "left"))
    return j.select(
        "auction_house_id", "auction_house_name", "location", "auction_house_score", "auction_house_tier", "volatility_score", "volatility_tier",
        round_even(F.coalesce("clearance_rate", F.lit(0.0)), 3).alias("clearance_rate"), round_even("avg_bids", 2).alias("avg_bids"),
        round_even("median_premium", 3).alias("median_premium"), round_even("_depth", 3).alias("depth_index"), "confidence",
        F.struct("lots_total", "lots_with_reserve", "lots_sold", "cv_last12").alias("drivers_json"),
        F.lit(created_at).cast("timestamp").alias("created_at"))


def leaderboard(scores: DataFrame, score: str, key: str, k: int | None) -> DataFrame:
    """Rows ordered by score descending (nulls last), ties by key, with a 1-based rank.

    With ``k`` only the first k rows are kept; Spark takes the top k of every
    partition before merging them.
    """
    ordered = scores.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc())
    if k is not None:
        ordered = ordered.limit(k)
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc())
    return ordered.withColumn("rank", F.row_number().over(w).cast("long"))


def house_leaderboard(t: Mapping[str, DataFrame], k: int = 20) -> DataFrame:
    s = house_scores(t).select("auction_house_id", "auction_house_score")
    top = leaderboard(s, "auction_house_score", "auction_house_id", k)
    names = t["houses"].select("auction_house_id", "auction_house_name", "location")
    return (top.join(names, "auction_house_id", "left")
            .select("rank", "auction_house_id", "auction_house_name", "location",
                    "auction_house_score"))


def house_scores_basic(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Basic house score from yearly auction volume and age.

    100 * (.7 mm(largest annual_auctions, null as 0) + .3 mm(age)), unrounded, where
    age = max(year - earliest founded year, 0) and 0 without a year.
    """
    h = t["houses"].groupBy("auction_house_id").agg(
        F.min("founded_year").alias("earliest_year"),
        F.coalesce(F.max("annual_auctions"), F.lit(0)).alias("annual_auctions"))
    h = h.withColumn("age_years", F.coalesce(
        F.greatest(F.lit(year) - F.col("earliest_year"), F.lit(0)), F.lit(0)).cast("long"))
    h = materialize(h)
    mm = minmax_many(h, ["annual_auctions", "age_years"])
    score = F.lit(100.0) * (F.lit(0.7) * mm["annual_auctions"] + F.lit(0.3) * mm["age_years"])
    h = h.withColumn("auction_house_score", score)
    basic_tiers = [(100.0 * 2 / 3, "Tier 1"), (100.0 / 3, "Tier 2")]
    return h.select("auction_house_id", "earliest_year", "age_years", "annual_auctions",
                    "auction_house_score",
                    tier("auction_house_score", basic_tiers, "Tier 3").alias("auction_house_tier"))
