"""Recompute every entity score table for one scoring year and run timestamp, and write each.

Each published table carries its scores, a nested ``drivers_json`` record of the
inputs that produced them, and the run's ``created_at`` timestamp.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.plans import artists, dealers, houses, museums, provenance


def with_drivers(df: DataFrame, keep: list[str], drivers: list[str], created_at: dt.datetime) -> DataFrame:
    """Scores as columns, their drivers packed in one nested record, and the run timestamp."""
    return df.select(*keep, F.struct(*drivers).alias("drivers_json"),
                     F.lit(created_at).cast("timestamp").alias("created_at"))


def score_tables(t: Mapping[str, DataFrame], year: int,
                 created_at: dt.datetime) -> dict[str, Callable[[], DataFrame]]:
    """A builder per score table; nothing is computed until a builder is called."""
    return {
        "house_scores": lambda: houses.house_score_table(t, year, created_at),
        "artist_scores": lambda: with_drivers(
            artists.artist_scores(t, year),
            ["artist_id", "name", "nationality", "reputation_score", "volatility_score", "confidence"],
            ["inst_n", "sales_n", "bids_n", "prem_n", "dealer_strength", "mom_n", "cv_quarterly", "sales_3y",
             "loans_3y"], created_at),
        "gallery_scores": lambda: with_drivers(
            dealers.gallery_scores(t, year)
            .join(dealers.dealer_earnings_volatility(t, year).select("dealer_id", "volatility_score"), "dealer_id", "left")
            .join(dealers.dealer_confidence(t), "dealer_id", "left"),
            ["dealer_id", "gallery_id", "gallery_name", "location", "gallery_score", "volatility_score", "confidence"],
            ["roster_size", "shows_n", "latest_year_earning", "earnings_growth", "is_top_city"], created_at),
        "museum_scores": lambda: with_drivers(
            museums.museum_scores(t, year).join(
                museums.museum_loan_volatility(t).select("museum_id", "volatility_score"), "museum_id", "left"),
            ["museum_id", "museum_score", "volatility_score", "confidence"],
            ["vis_log1p", "age", "loans_3y", "avg_loan_length"], created_at),
        "provenance_scores": lambda: with_drivers(
            provenance.provenance_scores(t, year),
            ["artwork_id", "prov_score", "volatility_score", "confidence"],
            ["owners_count", "inst_share", "mean_gap_months", "median_holding_years", "source_cred", "cv_own",
             "provenance_records", "dated_ownership_links"], created_at),
        "house_scores_basic": lambda: with_drivers(
            houses.house_scores_basic(t, year), ["auction_house_id", "auction_house_score", "auction_house_tier"],
            ["earliest_year", "age_years", "annual_auctions"], created_at),
        "gallery_scores_basic": lambda: with_drivers(
            dealers.gallery_scores_basic(t), ["gallery_id", "gallery_score"], ["number_of_artist", "cities_flag"],
            created_at),
        "museum_scores_basic": lambda: with_drivers(
            museums.museum_scores_basic(t), ["museum_id", "museum_score"],
            ["age", "annual_visitors", "visitors_log"], created_at),
        "provenance_scores_basic": lambda: with_drivers(
            provenance.provenance_scores_basic(t, year), ["artwork_id", "provenance_score"],
            ["records_count", "earliest_year", "age_years", "institutional_flag", "method_bonus_flag"], created_at),
        "artist_scores_basic": lambda: with_drivers(
            artists.artist_scores_basic(t, provenance.provenance_scores_basic(t, year), year),
            ["artist_id", "reputation_score"],
            ["num_artworks", "ins_log", "avg_prov", "signed_ratio", "avg_age"], created_at),
    }


def refresh_scores(t: Mapping[str, DataFrame], out_dir: str, year: int = 2025,
                   created_at: dt.datetime | None = None) -> DataFrame:
    """Write every score table under ``out_dir``; returns (table, rows, path, created_at) per table."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark = t["artworks"].sparkSession
    rows = []
    for name, build in score_tables(t, year, created_at).items():
        path = os.path.join(out_dir, name)
        build().write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table string, rows long, path string").withColumn(
        "created_at", F.lit(created_at).cast("timestamp"))
