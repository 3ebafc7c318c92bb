"""Feature marts: per-artwork features and the per-sale tables the price models learn from.

Dimensions and per-artwork counts are aggregated before they are joined to the
sales, so every join is one row per key on the dimension side.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import clean_label, floor_zero, region_of, safe_log1p, truthy_flag
from gavel.operators.quantiles import columns_quantiles
from gavel.operators.ranking import global_positions
from gavel.plans.artists import artist_scores
from gavel.plans.dealers import exact_city_flag
from gavel.plans.houses import house_scores, house_volatility
from gavel.plans.lots import one_per_id, priced_sales, with_outcomes
from gavel.plans.provenance import provenance_scores
from gavel.sources.tables import shared

SIGNALS = ["press_index", "institution_score", "gallery_tier_max", "exhibition_count"]


def artwork_features(t: Mapping[str, DataFrame], year: int = 2025) -> DataFrame:
    """Cleaned geometry, logs, age, medium and signature flag per artwork."""
    a = t["artworks"]
    length, width, height = (floor_zero(c) for c in ("artwork_length", "artwork_width", "artwork_height"))
    area = length * width
    volume = area * height
    age = F.coalesce(F.greatest(F.lit(year) - F.col("year_created"), F.lit(0)), F.lit(0)).cast("long")
    return a.select("artwork_id", area.alias("area"), volume.alias("volume"),
                    safe_log1p(area).alias("log_area"), safe_log1p(volume).alias("log_volume"),
                    safe_log1p("insurance_value").alias("log_insurance"), age.alias("age"),
                    clean_label("medium").alias("medium_clean"), truthy_flag("signed").alias("signed_flag"))


def standardized_signals(t: Mapping[str, DataFrame], cols=tuple(SIGNALS), fit_on: DataFrame | None = None) -> DataFrame:
    """Median-imputed, standardised signals (population sd; sd 0 counts as 1).

    Statistics come from ``fit_on`` (default: all artworks) and apply to every
    artwork. A column with no value at all is left out.
    """
    a = t["artworks"]
    fit = fit_on if fit_on is not None else a
    meds = dict(zip(cols, (q[0] for q in columns_quantiles(fit, list(cols), [0.5]))))
    keep = [c for c in cols if meds[c] is not None]
    filled = {c: F.coalesce(F.col(c), F.lit(meds[c])) for c in keep}
    stats = fit.agg(*[F.avg(filled[c]).alias(f"m_{c}") for c in keep],
                    *[F.stddev_pop(filled[c]).alias(f"s_{c}") for c in keep]).first().asDict() if keep else {}
    out = [F.col("artwork_id")]
    for c in keep:
        sd = stats[f"s_{c}"] or 0.0
        sd = sd if sd != 0.0 else 1.0
        out.append(((filled[c] - F.lit(stats[f"m_{c}"])) / F.lit(sd)).alias(f"num_{c}"))
    return a.select(*out)


def category_level(c) -> F.Column:
    """Category label for one-hot coding: cleaned text, null as ``MISSING``."""
    return F.coalesce(clean_label(c), F.lit("MISSING"))


def one_hot_levels(t: Mapping[str, DataFrame]) -> DataFrame:
    """Levels of artwork medium, sorted by code point, with their one-hot slot and count."""
    levels = t["artworks"].groupBy(category_level("medium").alias("level")).agg(F.count("*").alias("count"))
    ranked = global_positions(levels, ["level"], "slot")
    return ranked.select("level", "slot", "count")


def linear_feature_mart(t: Mapping[str, DataFrame], year: int = 2025,
                        house: DataFrame | None = None, artist: DataFrame | None = None,
                        provenance: DataFrame | None = None) -> DataFrame:
    """Per priced, dated sale: artwork, lot and entity-score features with price targets.

    Score tables may be passed in (for instance as published); otherwise they are
    computed from the same tables, and the mart is built once per job.
    """
    if house is None and artist is None and provenance is None:
        return shared(t, f"linear_mart_{year}", lambda: _linear_mart(t, year, None, None, None))
    return _linear_mart(t, year, house, artist, provenance)


def _linear_mart(t, year, house, artist, provenance) -> DataFrame:
    sales = with_outcomes(priced_sales(t).filter(F.col("sale_date").isNotNull()))
    feats = artwork_features(t, year).select("artwork_id", "area", "log_area", "age", "medium_clean", "signed_flag")
    missing = {name: build for name, given, build in (
        ("house", house, lambda: house_scores(t, year).select("auction_house_id", "auction_house_score").join(
            house_volatility(t).select("auction_house_id", F.col("volatility_score").alias("house_volatility")), "auction_house_id", "left")),
        ("artist", artist, lambda: artist_scores(t, year).select("artist_id", F.col("reputation_score").alias("artist_score"),
                                                                 F.col("volatility_score").alias("artist_volatility"))),
        ("provenance", provenance, lambda: provenance_scores(t, year).select("artwork_id", F.col("prov_score").alias("provenance_score"),
                                                                             F.col("volatility_score").alias("provenance_volatility"))),
    ) if given is None}
    if missing:  # independent of each other, and each a row of small jobs, so they run side by side
        with ThreadPoolExecutor(len(missing)) as pool:
            built = dict(zip(missing, pool.map(lambda build: build(), missing.values()), strict=True))
        house, artist, provenance = built.get("house", house), built.get("artist", artist), built.get("provenance", provenance)
    location = t["houses"].select("auction_house_id", "location")
    j = (sales.join(feats, "artwork_id", "left").join(location, "auction_house_id", "left")
         .join(house, "auction_house_id", "left").join(artist, "artist_id", "left")
         .join(provenance, "artwork_id", "left"))
    return j.select(
        "bid_data_id", "auction_id", "artwork_id", "artist_id", "auction_house_id", "sale_date",
        "area", "log_area", "age", F.col("medium_clean").alias("medium"), "signed_flag",
        F.concat(F.lit("Q"), F.quarter("sale_date").cast("string")).alias("season_q"),
        F.year("sale_date").cast("long").alias("year"),
        F.col("has_reserve").cast("long").alias("reserve_gt0"), "premium",
        F.col("number_of_bids").cast("double").alias("mean_bids"),
        region_of("location").alias("region"),
        "auction_house_score", "house_volatility", "artist_score", "artist_volatility",
        "provenance_score", "provenance_volatility",
        F.col("final_price").alias("y_price"), F.log1p("final_price").alias("y_log_price"))


def tree_feature_mart(t: Mapping[str, DataFrame], year: int = 2024) -> DataFrame:
    """Per (sale, dealer): sizes, age at sale, flags, insurance, season, city, nationality,
    dealer earnings, record counts and targets. A sale repeats once per dealer of its artist;
    a sale whose artist has no dealer keeps one row with a null dealer.
    """
    return shared(t, f"tree_mart_{year}", lambda: _tree_mart(t, year))


def _tree_mart(t: Mapping[str, DataFrame], year: int) -> DataFrame:
    sales = with_outcomes(priced_sales(t))
    a = t["artworks"]
    length, width, height = (floor_zero(c) for c in ("artwork_length", "artwork_width", "artwork_height"))
    area = length * width
    works = a.select("artwork_id", area.alias("area"), (area * height).alias("volume"),
                     "year_created", "medium", truthy_flag("signed").alias("signed_flag"),
                     safe_log1p("insurance_value").alias("log_insurance"))
    dealers = F.array_distinct(F.filter("dealer_ids", lambda d: d.isNotNull()))
    artists = t["artists"].select("artist_id", "nationality", F.explode_outer(dealers).alias("dealer_id"))
    earn = (one_per_id(t["earnings"], "earnings_id").groupBy("dealer_id")
            .agg(F.avg("earnings").alias("dealer_avg_earnings")))
    counts = []
    for table, name, key in (("ownership", "ownership_count", "ownership_id"), ("loans", "loan_count", "loan_id"),
                             ("provenance", "provenance_count", "provenance_id")):
        counts.append(one_per_id(t[table], key).groupBy("artwork_id").agg(F.count("*").alias(name)))
    houses = t["houses"].select("auction_house_id", "auction_house_rating", "location")
    j = (sales.join(works, "artwork_id", "left").join(artists, "artist_id", "left")
         .join(earn, "dealer_id", "left").join(houses, "auction_house_id", "left"))
    for c in counts:
        j = j.join(c, "artwork_id", "left")
    year_ref = F.coalesce(F.col("year_created"), F.lit(year))
    sale_year = F.coalesce(F.year("sale_date"), F.lit(year))
    return j.select(
        "bid_data_id", "dealer_id", "auction_id", "artwork_id", "artist_id", "auction_house_id", "sale_date",
        "area", "volume", safe_log1p("area").alias("log_area"), safe_log1p("volume").alias("log_volume"),
        F.greatest(sale_year - year_ref, F.lit(0)).cast("double").alias("artwork_age"),
        "signed_flag", "log_insurance",
        F.when(F.col("sale_date").isNotNull(), F.concat(F.lit("Q"), F.quarter("sale_date").cast("string"))).alias("season_q"),
        F.year("sale_date").cast("long").alias("auction_year"),
        F.col("has_reserve").cast("long").alias("reserve_gt0"),
        F.coalesce("premium", F.lit(0.0)).alias("premium"),
        exact_city_flag("location").alias("is_top_city"), "nationality", "medium", "location",
        "dealer_avg_earnings", safe_log1p("dealer_avg_earnings").alias("log_dealer_avg_earnings"),
        "ownership_count", "loan_count", "provenance_count", "auction_house_rating",
        F.col("final_price").alias("y_price"), F.log1p("final_price").alias("y_log_price"))
