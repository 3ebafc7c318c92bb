"""Each job with a SQL statement of its result is compared with that statement run in DuckDB."""

import os

import pytest

from gavel import jobs
from gavel.plans.sqltext import sql_names, sql_text
from tests.conftest import data_root
from tests.oracle import compare, run_sql

KEYS = {
    "house_scores": ["auction_house_id"], "lot_outcomes": ["bid_data_id"], "price_targets": ["bid_data_id"],
    "first_sale_per_artwork": ["artwork_id"], "quarterly_house_prices": ["auction_house_id", "quarter_end"],
    "house_confidence": ["auction_house_id"], "house_scores_basic": ["auction_house_id"],
    "top_city_flags": ["gallery_id"], "gallery_scores_basic": ["gallery_id"], "museum_scores_basic": ["museum_id"],
    "provenance_scores_basic": ["artwork_id"], "artwork_features": ["artwork_id"],
    "museum_owner_share": ["artwork_id"], "provenance_key_universe": ["artwork_id"],
    "source_credibility": ["artwork_id"], "median_holding_years": ["artwork_id"],
    "ownership_change_cv": ["artwork_id"], "ownership_chain_gaps": ["artwork_id"],
    "artist_work_profile": ["artist_id"], "artist_loan_counts": ["artist_id"],
    "artist_sales_activity": ["artist_id"], "dealer_earnings_growth": ["dealer_id"], "price_quantiles": ["p"],
    "temporal_split": ["bid_data_id"], "one_hot_levels": ["level"], "join_coverage": ["step"],
    "house_volatility": ["auction_house_id"], "museum_scores": ["museum_id"], "museum_leaderboard": ["rank"],
    "dealer_earnings_volatility": ["dealer_id"], "insurance_normalization": ["artwork_id"],
    "house_leaderboard": ["rank"], "baseline_metrics": None, "interval_calibration": None,
    "expanding_window_folds": ["bid_data_id"], "standardized_signals": ["artwork_id"],
    "gallery_scores": ["dealer_id"], "artist_dealer_strength": ["artist_id"],
    "artist_price_momentum": ["artist_id"], "museum_loan_volatility": ["museum_id"],
    "artist_price_volatility": ["artist_id"], "artist_scores_basic": ["artist_id"], "residual_table": None,
    "comparable_sales": ["artwork_id", "rank"], "owner_portfolio_values": ["owner_id"], "answered_requests": ["request_id"],
    "backfill_bid_counts": ["bid_data_id"], "annual_market_report": ["year", "region", "medium"], "sale_history_features": ["bid_data_id"],
    "published_valuation_accuracy": ["fetched_at", "medium_clean"], "wartime_ownership_gaps": ["artwork_id", "gap_start"],
}

FOLDERS = ["sf0.01", "sf0.001", "odd"]


def _root(folder):
    if folder == "odd":
        return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_root(folder)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_sql(spark, name, folder):
    root = _root(folder)
    if not os.path.exists(os.path.join(root, "auctions.parquet")):
        pytest.skip("no market tables in this folder")
    compare(getattr(jobs, name)(spark, root), run_sql(root, sql_text(name)), KEYS[name])
