"""Artist reputation: recent sales and loans, dealer strength, price momentum and stability.

Lots and loans name their artist directly only sometimes; otherwise the artist
comes from the artwork. That lookup is one join on artwork_id, which Spark
shuffles on the artwork key (or broadcasts when the artworks side is small).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import quarter_end, recency_decay, round_even, safe_log1p, text_date, truthy_flag, year_end, years_between
from gavel.operators.aggregates import compound_growth
from gavel.operators.quantiles import grouped_median, grouped_quantiles
from gavel.operators.normalize import materialize, minmax_many, robust_minmax, robust_minmax_many, stability_score
from gavel.plans.houses import trailing_cv
from gavel.plans.lots import lot_table, one_per_id, with_outcomes
from gavel.sources.tables import shared


def with_artist(df: DataFrame, artworks: DataFrame) -> DataFrame:
    """Fill a missing artist_id from the artwork's artist."""
    works = artworks.select("artwork_id", F.col("artist_id").alias("_work_artist"))
    return (df.join(works, "artwork_id", "left")
            .withColumn("artist_id", F.coalesce("artist_id", "_work_artist")).drop("_work_artist"))


def artist_lots(t: Mapping[str, DataFrame]) -> DataFrame:
    """Dated lots with their artist (from the auction, else from the artwork)."""
    def build() -> DataFrame:
        lots = lot_table(t).filter(F.col("sale_date").isNotNull())
        return with_artist(lots, t["artworks"]).filter(F.col("artist_id").isNotNull())
    return shared(t, "artist_lots", build)


def artist_ids(t: Mapping[str, DataFrame]) -> DataFrame:
    return t["artists"].select("artist_id").distinct()


def sales_activity(t: Mapping[str, DataFrame], since: dt.date) -> DataFrame:
    """Per artist with lots dated from ``since``: lots, mean bids, median premium, last sale."""
    lots = with_outcomes(artist_lots(t).filter(F.col("sale_date") >= F.lit(since)))
    agg = lots.groupBy("artist_id").agg(
        F.count("*").alias("sales_3y"),
        F.avg("number_of_bids").alias("_bids"),
        F.max("sale_date").alias("last_sale_date"),
    ).join(grouped_median(lots, ["artist_id"], "premium", "_prem"), "artist_id", "left")
    return agg.select("artist_id", "sales_3y", F.coalesce("_bids", F.lit(0.0)).alias("bids_mean"),
             F.coalesce("_prem", F.lit(0.0)).alias("median_premium"), "last_sale_date")


def artist_sales_activity(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Lots, mean bids and median reserve premium since 1 January of year - 3, per listed artist."""
    act = sales_activity(t, dt.date(year - 3, 1, 1))
    return artist_ids(t).join(act, "artist_id", "left").select(
        "artist_id", F.coalesce("sales_3y", F.lit(0)).cast("long").alias("sales_3y"),
        F.coalesce("bids_mean", F.lit(0.0)).alias("bids_mean"),
        F.coalesce("median_premium", F.lit(0.0)).alias("median_premium"))


def loans_clean(t: Mapping[str, DataFrame]) -> DataFrame:
    loans = one_per_id(t["loans"], "loan_id")
    return loans.withColumn("loan_day", text_date("loan_date"))


def loan_counts(t: Mapping[str, DataFrame], since: dt.date) -> DataFrame:
    loans = loans_clean(t).filter(F.col("loan_day") >= F.lit(since))
    loans = with_artist(loans.select("loan_id", "artwork_id", "artist_id"), t["artworks"])
    return (loans.filter(F.col("artist_id").isNotNull())
            .groupBy("artist_id").agg(F.count("*").alias("loans_3y")))


def artist_loan_counts(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    counts = loan_counts(t, dt.date(year - 3, 1, 1))
    return artist_ids(t).join(counts, "artist_id", "left").select(
        "artist_id", F.coalesce("loans_3y", F.lit(0)).cast("long").alias("loans_3y"))


def dealer_features(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Per dealer with earnings rows: level = ln(1 + year total, floored at 0) and 3-year CAGR."""
    e = one_per_id(t["earnings"], "earnings_id").filter(F.col("dealer_id").isNotNull())
    totals = e.groupBy("dealer_id").agg(
        F.sum(F.when(F.col("year") == year, F.col("earnings"))).alias("_s"))
    level = F.log1p(F.when(F.col("_s").isNull() | (F.col("_s") < 0), F.lit(0.0)).otherwise(F.col("_s")))
    growth = compound_growth(e, "dealer_id", "year", "earnings", year - 2, year)
    return (totals.select("dealer_id", level.alias("level"))
            .join(growth.select("dealer_id", F.col("growth").alias("cagr")), "dealer_id", "left"))


def artist_dealer_links(t: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (artist, dealer) pairs of the artists' dealer lists."""
    a = t["artists"].select("artist_id", F.explode("dealer_ids").alias("dealer_id"))
    return a.filter(F.col("dealer_id").isNotNull()).distinct()


def artist_dealer_strength(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Median dealer level and CAGR per artist, scaled into a 0-1 dealer strength."""
    links = artist_dealer_links(t).join(dealer_features(t, year), "dealer_id", "inner")
    meds = (grouped_median(links, ["artist_id"], "level", "_level")
            .join(grouped_median(links, ["artist_id"], "cagr", "_cagr"), "artist_id", "full_outer"))
    per = links.groupBy("artist_id").agg(F.count("*").alias("dealers_n")).join(meds, "artist_id", "left")
    per = per.select("artist_id", "dealers_n",
                     F.coalesce("_level", F.lit(0.0)).alias("earnings_level"),
                     F.coalesce("_cagr", F.lit(0.0)).alias("earnings_cagr"))
    per = materialize(per)
    wn = robust_minmax_many(per, ["earnings_level", "earnings_cagr"])
    strength = F.lit(0.6) * wn["earnings_level"] + F.lit(0.4) * wn["earnings_cagr"]
    return per.withColumn("dealer_strength", strength)


def artist_quarter_medians(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per artist and observed quarter: median of final prices above 0 (null if none)."""
    def build() -> DataFrame:
        lots = artist_lots(t).withColumn("quarter_end", quarter_end("sale_date"))
        keys = ["artist_id", "quarter_end"]
        series = lots.groupBy(*keys).agg(F.count("*").alias("_lots"))
        price = F.when(F.col("final_price") > 0, F.col("final_price"))
        med = grouped_median(lots, keys, price, "q_median")
        return series.join(med, keys, "left").drop("_lots")
    return shared(t, "artist_quarter_medians", build)


def momentum(series: DataFrame, key: str, order: str, value: str, n: int = 8) -> DataFrame:
    """Least-squares slope of ln(1 + value) over each key's n latest observed periods.

    Nulls are dropped after the n periods are taken and the rest are numbered
    0, 1, ... in time order; fewer than 2 points give 0.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    last = (series.withColumn("_rn", F.row_number().over(w))
            .filter((F.col("_rn") <= n) & F.col(value).isNotNull()))
    w2 = Window.partitionBy(key).orderBy(F.col(order).asc())
    pts = last.withColumn("_pos", (F.row_number().over(w2) - 1).cast("double"))
    y = F.log1p(F.col(value))
    return pts.groupBy(key).agg(
        F.count("*").alias("points"),
        F.when(F.count("*") >= 2, F.regr_slope(y, F.col("_pos"))).otherwise(F.lit(0.0)).alias("momentum"))


def artist_price_momentum(t: Mapping[str, DataFrame]) -> DataFrame:
    q = artist_quarter_medians(t)
    m = momentum(q, "artist_id", "quarter_end", "q_median", 8)
    everyone = q.select("artist_id").distinct()
    return everyone.join(m, "artist_id", "left").select(
        "artist_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("momentum", F.lit(0.0)).alias("momentum"))


def artist_price_volatility(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Stability of each recently active artist's 12 latest quarterly median prices."""
    q = artist_quarter_medians(t)
    recent = (artist_lots(t).filter(F.col("sale_date") >= F.lit(dt.date(year - 3, 1, 1)))
              .select("artist_id").distinct())
    cv = trailing_cv(q, "artist_id", "quarter_end", "q_median", 12)
    rows = materialize(recent.join(cv, "artist_id", "left").select("artist_id", F.col("cv").alias("cv_quarterly")))
    return rows.withColumn("volatility_score", round_even(stability_score(rows, "cv_quarterly"), 2))


def artist_work_profile(t: Mapping[str, DataFrame]) -> DataFrame:
    """Works, insurance totals and creation-year span per artist, listed or not."""
    works = t["artworks"].filter(F.col("artist_id").isNotNull())
    agg = works.groupBy("artist_id").agg(
        F.count("*").alias("num_artworks"), F.sum("insurance_value").alias("_sum"),
        F.avg("insurance_value").alias("insurance_mean"),
        F.min("year_created").alias("first_year"), F.max("year_created").alias("last_year"))
    listed = artist_ids(t).withColumn("in_artists", F.lit(True))
    j = listed.join(agg, "artist_id", "full_outer")
    return j.select("artist_id", F.coalesce("in_artists", F.lit(False)).alias("in_artists"),
                    F.coalesce("num_artworks", F.lit(0)).cast("long").alias("num_artworks"),
                    F.coalesce("_sum", F.lit(0.0)).alias("insurance_sum"), "insurance_mean",
                    "first_year", "last_year")


def artist_scores_basic(t: Mapping[str, DataFrame], provenance_scores: DataFrame,
                        year: int = 2025) -> DataFrame:
    """Basic reputation from insurance, provenance scores, output, signatures and age of works.

    round(100 * (.4 mm(ln(1 + avg insurance)) + .25 mm(avg provenance score)
    + .2 mm(works) + .1 mm(signed share) + .05 mm(avg age))), over the union of
    listed artists and artists of works, missing drivers as 0.
    """
    works = t["artworks"].filter(F.col("artist_id").isNotNull())
    works = works.join(provenance_scores.select("artwork_id", "provenance_score"), "artwork_id", "left")
    age = F.when(F.col("year_created").isNotNull(),
                 F.greatest(F.lit(year) - F.col("year_created"), F.lit(0)))
    agg = works.groupBy("artist_id").agg(
        F.count("*").alias("num_artworks"), F.avg("insurance_value").alias("avg_insurance"),
        F.avg(truthy_flag("signed")).alias("signed_ratio"), F.avg(age).alias("avg_age"),
        F.avg("provenance_score").alias("avg_prov"))
    j = artist_ids(t).join(agg, "artist_id", "full_outer").select(
        "artist_id", F.coalesce("num_artworks", F.lit(0)).cast("long").alias("num_artworks"),
        F.coalesce(F.log1p(F.coalesce("avg_insurance", F.lit(0.0))), F.lit(0.0)).alias("ins_log"),
        F.coalesce("avg_prov", F.lit(0.0)).alias("avg_prov"),
        F.coalesce("signed_ratio", F.lit(0.0)).alias("signed_ratio"),
        F.coalesce("avg_age", F.lit(0.0)).alias("avg_age"),
        F.coalesce("avg_insurance", F.lit(0.0)).alias("avg_insurance_value"))
    j = materialize(j)
    mm = minmax_many(j, ["ins_log", "avg_prov", "num_artworks", "signed_ratio", "avg_age"])
    raw = F.lit(100.0) * (F.lit(0.4) * mm["ins_log"] + F.lit(0.25) * mm["avg_prov"]
                          + F.lit(0.2) * mm["num_artworks"]
                          + F.lit(0.1) * mm["signed_ratio"] + F.lit(0.05) * mm["avg_age"])
    return j.withColumn("reputation_score", round_even(raw, 0).cast("long"))


def artist_scores(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Market reputation 0-100 per listed artist, with price stability and confidence.

    100 * (.25 wn(loans) + .20 wn(sales) + .15 wn(mean bids) + .15 wn(median premium)
    + .15 dealer strength + .10 wn(momentum)). Each driver is scaled over the
    artists that have it and is 0 for the others. Confidence is
    .5 * min(sales / 15, 1) + .5 * recency of the latest recent sale.
    """
    since = dt.date(year - 3, 1, 1)
    loans = loan_counts(t, since)
    loans = materialize(loans)
    loans = loans.withColumn("inst_n", robust_minmax(loans, "loans_3y"))
    act = sales_activity(t, since)
    q = artist_quarter_medians(t)
    mom = momentum(q, "artist_id", "quarter_end", "q_median", 8).select("artist_id", "momentum")
    act = act.join(mom, "artist_id", "left").withColumn("momentum", F.coalesce("momentum", F.lit(0.0)))
    act = materialize(act)
    wn = robust_minmax_many(act, ["sales_3y", "bids_mean", "median_premium", "momentum"])
    act = act.withColumns({"sales_n": wn["sales_3y"], "bids_n": wn["bids_mean"],
                           "prem_n": wn["median_premium"], "mom_n": wn["momentum"]})
    dealer = artist_dealer_strength(t, year).select("artist_id", "dealer_strength")
    vol = artist_price_volatility(t, year)
    base = t["artists"].select("artist_id", "name", "nationality").dropDuplicates(["artist_id"])
    j = (base.join(loans, "artist_id", "left").join(act, "artist_id", "left")
         .join(dealer, "artist_id", "left").join(vol, "artist_id", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    raw = F.lit(100.0) * (F.lit(0.25) * z("inst_n") + F.lit(0.20) * z("sales_n") + F.lit(0.15) * z("bids_n")
                          + F.lit(0.15) * z("prem_n") + F.lit(0.15) * z("dealer_strength")
                          + F.lit(0.10) * z("mom_n"))
    recency = F.when(F.col("last_sale_date").isNotNull(),
                     recency_decay(years_between("last_sale_date", year_end(year))))
    conf = (F.lit(0.5) * F.least(F.coalesce("sales_3y", F.lit(0)) / F.lit(15.0), F.lit(1.0))
            + F.lit(0.5) * F.coalesce(recency, F.lit(0.0)))
    return j.select(
        "artist_id", round_even(raw, 2).alias("reputation_score"),
        round_even(z("volatility_score"), 2).alias("volatility_score"),
        round_even(F.least(F.greatest(conf, F.lit(0.0)), F.lit(1.0)), 3).alias("confidence"),
        "name", "nationality",
        z("inst_n").alias("inst_n"), z("sales_n").alias("sales_n"), z("bids_n").alias("bids_n"),
        z("prem_n").alias("prem_n"), z("dealer_strength").alias("dealer_strength"),
        z("mom_n").alias("mom_n"), "cv_quarterly",
        F.coalesce("sales_3y", F.lit(0)).cast("long").alias("sales_3y"),
        F.coalesce("loans_3y", F.lit(0)).cast("long").alias("loans_3y"))
