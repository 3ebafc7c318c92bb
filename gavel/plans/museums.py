"""Museum scores: visitors, age, loan activity, stability and confidence."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import quarter_end, recency_decay, round_even, year_end, years_between
from gavel.operators.normalize import materialize, minmax_many, robust_minmax_many, stability_score
from gavel.plans.artists import loans_clean
from gavel.plans.houses import leaderboard, trailing_cv


def visitors(c):
    """annual_visitors without surrounding spaces, as a whole number; else null."""
    s = F.trim(F.col(c))
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("long"))


def museum_loans(t: Mapping[str, DataFrame]) -> DataFrame:
    """Dated loans whose borrower is a known museum (exact id match)."""
    known = t["museums"].select(F.col("museum_id").alias("loaner_id"))
    loans = loans_clean(t).filter(F.col("loan_day").isNotNull())
    return loans.join(known, "loaner_id", "left_semi")


def museum_scores(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """100 * (.4 wn(ln(1 + visitors)) + .2 wn(age) + .3 wn(recent loans) + .1 wn(mean loan length))."""
    since = dt.date(year - 3, 1, 1)
    loans = museum_loans(t).groupBy(F.col("loaner_id").alias("museum_id")).agg(
        F.count("*").alias("_loans"),
        F.count_if(F.col("loan_day") >= F.lit(since)).alias("_recent"),
        F.avg("loan_length").alias("_len"), F.max("loan_day").alias("_last"))
    m = t["museums"].select("museum_id", "age", visitors("annual_visitors").alias("_vis"))
    rows = m.join(loans, "museum_id", "left").select(
        "museum_id",
        F.when(F.col("_vis") >= 0, F.log1p(F.col("_vis").cast("double"))).alias("vis_log1p"),
        "age",
        F.coalesce("_recent", F.lit(0)).cast("long").alias("loans_3y"),
        F.coalesce("_len", F.lit(0.0)).alias("avg_loan_length"),
        F.coalesce("_loans", F.lit(0)).alias("_loans"), "_last")
    rows = materialize(rows)
    wn = robust_minmax_many(rows, ["vis_log1p", "age", "loans_3y", "avg_loan_length"])
    raw = F.lit(100.0) * (F.lit(0.4) * F.coalesce(wn["vis_log1p"], F.lit(0.0))
                          + F.lit(0.2) * F.coalesce(wn["age"], F.lit(0.0))
                          + F.lit(0.3) * wn["loans_3y"] + F.lit(0.1) * wn["avg_loan_length"])
    recency = recency_decay(years_between("_last", year_end(year)))
    conf = F.when(F.col("_loans") > 0, F.lit(0.5) * F.least(F.col("_loans") / F.lit(20.0), F.lit(1.0))
                  + F.lit(0.5) * recency).otherwise(F.lit(0.0))
    return rows.select("museum_id", "vis_log1p", "age", "loans_3y", "avg_loan_length",
                       round_even(raw, 2).alias("museum_score"), round_even(conf, 3).alias("confidence"))


def museum_loan_volatility(t: Mapping[str, DataFrame]) -> DataFrame:
    """Stability of loan counts over each museum's 12 latest observed quarters."""
    q = (museum_loans(t).groupBy(F.col("loaner_id").alias("museum_id"),
                                 quarter_end("loan_day").alias("quarter_end"))
         .agg(F.count("*").cast("double").alias("n")))
    cv = materialize(trailing_cv(q, "museum_id", "quarter_end", "n", 12))
    scored = cv.withColumn("volatility_score", round_even(stability_score(cv, "cv"), 2))
    return t["museums"].select("museum_id").join(scored, "museum_id", "left").select(
        "museum_id", F.col("cv").alias("cv_loans_12q"), "volatility_score")


def museum_leaderboard(t: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    s = museum_scores(t).select("museum_id", "museum_score")
    top = leaderboard(s, "museum_score", "museum_id", k)
    names = t["museums"].select("museum_id", "name", "location")
    return top.join(names, "museum_id", "left").select("rank", "museum_id", "name", "location",
                                                        "museum_score")


def museum_scores_basic(t: Mapping[str, DataFrame]) -> DataFrame:
    """round(100 * (.3 mm(age) + .7 mm(log10(max(visitors, 1))))); bad inputs count 0."""
    v = visitors("annual_visitors")
    m = t["museums"].groupBy("museum_id").agg(
        F.max(F.when(F.col("age") > 0, F.col("age")).otherwise(F.lit(0))).alias("_age"),
        F.max(F.when(v > 0, v).otherwise(F.lit(0))).alias("_vis"))
    m = m.withColumn("_vlog", F.log10(F.greatest(F.col("_vis"), F.lit(1)).cast("double")))
    m = materialize(m)
    mm = minmax_many(m, ["_age", "_vlog"])
    raw = F.lit(100.0) * (F.lit(0.3) * mm["_age"] + F.lit(0.7) * mm["_vlog"])
    return m.select("museum_id", F.col("_age").cast("long").alias("age"),
                    F.col("_vis").cast("long").alias("annual_visitors"),
                    F.col("_vlog").cast("long").alias("visitors_log"),
                    round_even(raw, 0).cast("long").alias("museum_score"))
