"""Provenance quality: ownership chains, holding times, museum owners, source credibility.

Ownership spells are ordered within each artwork with a window partitioned by
artwork, so a chain's consecutive pairs come from ``lead`` rather than a
self-join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import (INSTITUTION_WORDS, METHOD_WORDS, contains_any, is_museum_id,
                             months_between_days, recency_decay, round_even, source_weight,
                             text_date, year_end, years_between)
from gavel.operators.aggregates import coef_variation
from gavel.operators.quantiles import grouped_median
from gavel.operators.ranking import next_in_chain
from gavel.operators.normalize import materialize, minmax_many, robust_minmax_many, stability_score
from gavel.plans.lots import one_per_id
from gavel.sources.tables import shared


def spells(t: Mapping[str, DataFrame]) -> DataFrame:
    """Ownership spells with parsed start and end dates (built once per job)."""
    o = t["ownership"]
    return shared(t, "spells", lambda: o.select(
        "ownership_id", "artwork_id", "collector_museum_id",
        text_date("ownership_start").alias("start"), text_date("ownership_end").alias("end")))


def ownership_chain_gaps(t: Mapping[str, DataFrame]) -> DataFrame:
    """Mean months from each spell's end to the next spell's start; overlaps count 0."""
    s = spells(t).filter(F.col("artwork_id").isNotNull())
    order = [F.col("start").asc_nulls_last(), F.col("end").asc_nulls_last(), F.col("ownership_id").asc()]
    s = next_in_chain(s, ["artwork_id"], order, "start", "_next")
    gap = F.when(F.col("end").isNotNull() & F.col("_next").isNotNull(),
                 F.greatest(months_between_days("end", "_next"), F.lit(0.0)))
    return s.groupBy("artwork_id").agg(
        F.count(gap).alias("pairs"), F.coalesce(F.avg(gap), F.lit(0.0)).alias("mean_gap_months"))


def median_holding_years(t: Mapping[str, DataFrame]) -> DataFrame:
    s = spells(t)
    ok = F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") >= F.col("start"))
    s = s.withColumn("_len", F.when(ok, years_between("start", "end")))
    counts = s.groupBy("artwork_id").agg(F.count("_len").alias("dated_spells"))
    med = grouped_median(s, ["artwork_id"], "_len", "_med")
    return counts.join(med, "artwork_id", "left").select(
        "artwork_id", "dated_spells", F.coalesce("_med", F.lit(0.0)).alias("median_holding_years"))


def museum_owner_share(t: Mapping[str, DataFrame]) -> DataFrame:
    o = t["ownership"]
    owner = F.col("collector_museum_id")
    agg = o.groupBy("artwork_id").agg(
        F.count_distinct(owner).alias("owners_count"),
        F.count_distinct(F.when(is_museum_id(owner), owner)).alias("_museums"))
    share = F.when(F.col("owners_count") > 0, F.col("_museums") / F.col("owners_count")).otherwise(F.lit(0.0))
    return agg.select("artwork_id", "owners_count", share.alias("inst_share"))


def source_credibility(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Recency-weighted mean source weight per artwork (undated records count 9.9 years old)."""
    p = one_per_id(t["provenance"], "provenance_id").filter(F.col("artwork_id").isNotNull())
    age = F.coalesce(years_between(text_date("date"), year_end(year)), F.lit(9.9))
    d = recency_decay(age)
    w = source_weight("source")
    agg = p.groupBy("artwork_id").agg(F.count("*").alias("records"), F.sum(w * d).alias("_num"),
                                       F.sum(d).alias("_den"))
    cred = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    return agg.select("artwork_id", "records", cred.alias("source_cred"))


def ownership_change_cv(t: Mapping[str, DataFrame]) -> DataFrame:
    """CV of spell starts per observed calendar year, per artwork."""
    s = spells(t)
    per_year = (s.filter(F.col("start").isNotNull())
                .groupBy("artwork_id", F.year("start").alias("y")).agg(F.count("*").cast("double").alias("n")))
    cv = per_year.groupBy("artwork_id").agg(F.count("*").alias("years_n"), coef_variation("n").alias("cv_own"))
    return (s.select("artwork_id").distinct().join(cv, "artwork_id", "left")
            .select("artwork_id", F.coalesce("years_n", F.lit(0)).cast("long").alias("years_n"), "cv_own"))


def provenance_key_universe(t: Mapping[str, DataFrame]) -> DataFrame:
    """Artworks with ownership or provenance evidence, and where each occurs."""
    o = t["ownership"].select("artwork_id").filter(F.col("artwork_id").isNotNull()).distinct() \
        .withColumn("in_ownership", F.lit(True))
    p = t["provenance"].select("artwork_id").filter(F.col("artwork_id").isNotNull()).distinct() \
        .withColumn("in_provenance", F.lit(True))
    j = o.join(p, "artwork_id", "full_outer")
    return j.select("artwork_id", F.coalesce("in_ownership", F.lit(False)).alias("in_ownership"),
                    F.coalesce("in_provenance", F.lit(False)).alias("in_provenance"))


def provenance_scores(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Provenance quality 0-100 per artwork, with stability and confidence.

    100 * (.3 museum share + .25 (1 - wn(mean gap)) + .2 wn(median holding)
    + .15 wn(distinct owners) + .1 source credibility). Ownership drivers are
    scaled over artworks with ownership rows and are 0 for the others.
    """
    own = (museum_owner_share(t).join(ownership_chain_gaps(t), "artwork_id", "left")
           .join(median_holding_years(t), "artwork_id", "left")
           .join(ownership_change_cv(t), "artwork_id", "left"))
    dated = spells(t).groupBy("artwork_id").agg(
        F.count_if(F.col("start").isNotNull() & F.col("end").isNotNull()).alias("dated_ownership_links"))
    own = own.join(dated, "artwork_id", "left")
    own = materialize(own)
    wn = robust_minmax_many(own, ["mean_gap_months", "median_holding_years", "owners_count"])
    own = own.withColumns({
        "cont_n": F.lit(1.0) - wn["mean_gap_months"],
        "hold_n": wn["median_holding_years"],
        "depth_n": wn["owners_count"],
        "_vol": stability_score(own, "cv_own"),
    })
    cred = source_credibility(t, year)
    keys = provenance_key_universe(t).select("artwork_id")
    j = keys.join(own, "artwork_id", "left").join(cred, "artwork_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    raw = F.lit(100.0) * (F.lit(0.3) * z("inst_share") + F.lit(0.25) * z("cont_n") + F.lit(0.2) * z("hold_n")
                          + F.lit(0.15) * z("depth_n") + F.lit(0.1) * z("source_cred"))
    records = F.coalesce("records", F.lit(0)).cast("double")
    links = F.when(F.col("owners_count") > 0,
                   F.col("dated_ownership_links") / F.col("owners_count")).otherwise(F.lit(0.0))
    clamp = lambda c: F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
    conf = F.lit(0.5) * clamp(records / F.lit(6.0)) + F.lit(0.5) * clamp(F.coalesce(links, F.lit(0.0)))
    return j.select(
        "artwork_id", round_even(raw, 2).alias("prov_score"), round_even(z("_vol"), 2).alias("volatility_score"),
        round_even(clamp(conf), 3).alias("confidence"),
        F.coalesce("owners_count", F.lit(0)).cast("long").alias("owners_count"),
        z("inst_share").alias("inst_share"), z("mean_gap_months").alias("mean_gap_months"),
        z("median_holding_years").alias("median_holding_years"), z("source_cred").alias("source_cred"),
        "cv_own", records.cast("long").alias("provenance_records"),
        F.coalesce("dated_ownership_links", F.lit(0)).cast("long").alias("dated_ownership_links"))


def provenance_scores_basic(t: Mapping[str, DataFrame], year: int = 2024) -> DataFrame:
    """round(100 * min(1, .6 mm(records) + .4 mm(age of earliest record) + .05 institution + .05 method))."""
    p = one_per_id(t["provenance"], "provenance_id").filter(F.col("artwork_id").isNotNull())
    agg = p.groupBy("artwork_id").agg(
        F.count("*").alias("records_count"),
        F.min(F.year(text_date("date"))).cast("long").alias("earliest_year"),
        F.max(contains_any("owner", INSTITUTION_WORDS).cast("long")).alias("institutional_flag"),
        F.max(contains_any("acquisition_method", METHOD_WORDS).cast("long")).alias("method_bonus_flag"))
    agg = agg.withColumn("age_years", F.coalesce(
        F.greatest(F.lit(year) - F.col("earliest_year"), F.lit(0)), F.lit(0)).cast("long"))
    agg = materialize(agg)
    mm = minmax_many(agg, ["records_count", "age_years"])
    raw = F.lit(100.0) * F.least(F.lit(1.0), F.lit(0.6) * mm["records_count"]
                                 + F.lit(0.4) * mm["age_years"]
                                 + F.lit(0.05) * F.col("institutional_flag")
                                 + F.lit(0.05) * F.col("method_bonus_flag"))
    return agg.select("artwork_id", "records_count", "earliest_year", "age_years", "institutional_flag",
                      "method_bonus_flag", round_even(raw, 0).cast("long").alias("provenance_score"))
