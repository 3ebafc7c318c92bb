"""Job catalogue: each function reads the tables of one folder and runs one job.

Every function takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from gavel.models.evaluate import report_frame
from gavel.plans import (appraisal, artists, backtest, closeness, dealers, explain, history, houses, ingest, lots, market, marts, museums,
                         pricing, provenance, quality, refresh, reports, splits, textmart, valuations)
from gavel.session import run_dir
from gavel.sources import load_tables


def house_scores(spark: SparkSession, root: str) -> DataFrame:
    """House market scores; the published table (drivers record, run timestamp) goes to the run folder."""
    t = load_tables(spark, root)
    created_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = os.path.join(_out(spark, "house_scores"), "house_scores")
    houses.house_score_table(t, 2025, created_at).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*houses.SCORE_COLUMNS)


def house_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Price stability 0-100 per house from the spread of its 12 latest quarterly median prices."""
    return houses.house_volatility(load_tables(spark, root))


def house_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Evidence confidence per house from lot volume and the recency of its latest sale."""
    return houses.house_confidence(load_tables(spark, root))


def house_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest-scoring houses with name and location."""
    return houses.house_leaderboard(load_tables(spark, root))


def house_scores_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic house score from yearly auction volume and age, with a tier."""
    return houses.house_scores_basic(load_tables(spark, root))


def lot_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per lot: reserve, sale and premium over the reserve."""
    return lots.lot_outcomes(load_tables(spark, root))


def price_targets(spark: SparkSession, root: str) -> DataFrame:
    """One row per priced lot of an artwork with a known artist."""
    return lots.price_targets(load_tables(spark, root))


def first_sale_per_artwork(spark: SparkSession, root: str) -> DataFrame:
    """Earliest dated, priced lot of each artwork and its log price."""
    return lots.first_sale_per_artwork(load_tables(spark, root))


def quarterly_house_prices(spark: SparkSession, root: str) -> DataFrame:
    """Lots, median and total hammer price per house and quarter."""
    return lots.quarterly_house_prices(load_tables(spark, root))


def backfill_bid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bid counts with missing values filled from the individual bid rows of the lot."""
    return lots.backfill_bid_counts(load_tables(spark, root))


def artist_sales_activity(spark: SparkSession, root: str) -> DataFrame:
    """Lots, mean bids and median reserve premium per artist since 2022."""
    return artists.artist_sales_activity(load_tables(spark, root))


def artist_loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Museum loans per artist since 2022."""
    return artists.artist_loan_counts(load_tables(spark, root))


def artist_dealer_strength(spark: SparkSession, root: str) -> DataFrame:
    """Strength of each artist's dealers from their latest earnings and earnings growth."""
    return artists.artist_dealer_strength(load_tables(spark, root))


def artist_price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Trend of log quarterly median price over each artist's last eight observed quarters."""
    return artists.artist_price_momentum(load_tables(spark, root))


def artist_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Price stability per recently active artist over its 12 latest quarterly medians."""
    return artists.artist_price_volatility(load_tables(spark, root))


def artist_work_profile(spark: SparkSession, root: str) -> DataFrame:
    """Works, insurance totals and creation-year span per artist, listed or not."""
    return artists.artist_work_profile(load_tables(spark, root))


def artist_scores(spark: SparkSession, root: str) -> DataFrame:
    """Market reputation 0-100 per artist, with price stability and confidence."""
    return artists.artist_scores(load_tables(spark, root))


def artist_scores_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic artist reputation from insurance, provenance, output, signatures and age of works."""
    t = load_tables(spark, root)
    return artists.artist_scores_basic(t, provenance.provenance_scores_basic(t)).select(
        "artist_id", "num_artworks", "reputation_score")


def dealer_earnings_growth(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual growth of each dealer's earnings, 2023 to 2025."""
    return dealers.dealer_earnings_growth(load_tables(spark, root))


def dealer_earnings_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Stability per dealer from the coefficient of variation of its earnings since 2021."""
    return dealers.dealer_earnings_volatility(load_tables(spark, root))


def gallery_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score 0-100 of each dealer with earnings, from earnings, growth, roster, shows and city."""
    return dealers.gallery_scores(load_tables(spark, root))


def gallery_scores_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic gallery score from roster size and a leading-city bonus."""
    return dealers.gallery_scores_basic(load_tables(spark, root))


def top_city_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each gallery sits in a leading art city, exactly and after normalising."""
    return dealers.top_city_flags(load_tables(spark, root))


def museum_scores(spark: SparkSession, root: str) -> DataFrame:
    """Museum score 0-100 from visitors, age, recent loans and loan length, with confidence."""
    return museums.museum_scores(load_tables(spark, root))


def museum_loan_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Stability of each museum's loan counts over its 12 latest observed quarters."""
    return museums.museum_loan_volatility(load_tables(spark, root))


def museum_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The 10 highest-scoring museums with name and location."""
    return museums.museum_leaderboard(load_tables(spark, root))


def museum_scores_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic museum prestige from age and visitor numbers."""
    return museums.museum_scores_basic(load_tables(spark, root))


def ownership_chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean months between consecutive ownership spells of each artwork."""
    return provenance.ownership_chain_gaps(load_tables(spark, root))


def median_holding_years(spark: SparkSession, root: str) -> DataFrame:
    """Median years an artwork stays with one owner."""
    return provenance.median_holding_years(load_tables(spark, root))


def museum_owner_share(spark: SparkSession, root: str) -> DataFrame:
    """Distinct owners per artwork and the share that are museums."""
    return provenance.museum_owner_share(load_tables(spark, root))


def source_credibility(spark: SparkSession, root: str) -> DataFrame:
    """Recency-weighted mean credibility of each artwork's provenance sources."""
    return provenance.source_credibility(load_tables(spark, root))


def ownership_change_cv(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of ownership changes per year, per artwork."""
    return provenance.ownership_change_cv(load_tables(spark, root))


def provenance_key_universe(spark: SparkSession, root: str) -> DataFrame:
    """Artworks with ownership or provenance evidence and where it occurs."""
    return provenance.provenance_key_universe(load_tables(spark, root))


def provenance_scores(spark: SparkSession, root: str) -> DataFrame:
    """Provenance quality 0-100 per artwork, with stability and confidence."""
    return provenance.provenance_scores(load_tables(spark, root))


def provenance_scores_basic(spark: SparkSession, root: str) -> DataFrame:
    """Basic provenance score from record count, age and institution or method bonuses."""
    return provenance.provenance_scores_basic(load_tables(spark, root))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Priced sales split by sale year: train up to 2019, test after; fails if a side is empty."""
    return splits.temporal_split_of_targets(load_tables(spark, root))


def artwork_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded artwork split, written as a table keyed by artwork and read back."""
    path = os.path.join(_out(spark, "artwork_holdout_split"), "split")
    splits.artwork_holdout_split(load_tables(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def artist_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded split of artists: exactly four fifths train."""
    return splits.artist_holdout_split(load_tables(spark, root))


def kfold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Seeded assignment of artworks to five folds of near-equal size."""
    return splits.kfold_assignment(load_tables(spark, root))


def expanding_window_folds(spark: SparkSession, root: str) -> DataFrame:
    """Time positions of dated priced sales and their validation fold."""
    return splits.expanding_window_folds(load_tables(spark, root))


def price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact market-wide quantiles of hammer prices."""
    return quality.price_quantiles(load_tables(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of hammer price per house (1% rank error)."""
    return quality.approx_price_quantiles(load_tables(spark, root))


def baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout MAE, R squared and share within 20% of a house-mean log price predictor."""
    return quality.baseline_metrics(load_tables(spark, root))


def interval_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Half-width of an 80% log-price interval from test residuals of the stand-in predictor."""
    return quality.interval_calibration(load_tables(spark, root))


def residual_table(spark: SparkSession, root: str) -> DataFrame:
    """Per test sale: true and predicted log price and price, and relative error, worst first."""
    return quality.baseline_residual_table(load_tables(spark, root))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys per input and rows left after each join of the sales chain."""
    return quality.join_coverage(load_tables(spark, root))


def insurance_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Plain and winsorised min-max scaling of insurance values."""
    return quality.insurance_normalization(load_tables(spark, root))


def artwork_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned geometry, logs, age, medium and signature flag per artwork."""
    return marts.artwork_features(load_tables(spark, root))


def standardized_signals(spark: SparkSession, root: str) -> DataFrame:
    """Median-imputed, standardised artwork signals."""
    return marts.standardized_signals(load_tables(spark, root))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Medium levels, their one-hot slots and counts."""
    return marts.one_hot_levels(load_tables(spark, root))


def linear_feature_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per priced, dated sale: features for the linear model with entity scores and targets."""
    return marts.linear_feature_mart(load_tables(spark, root))


def tree_feature_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per (sale, dealer): features for the tree models and targets."""
    return marts.tree_feature_mart(load_tables(spark, root))


def _out(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def elastic_net_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Test-sale predictions of the tuned elastic net; model and reports go to the run folder."""
    return pricing.run_elastic_net(load_tables(spark, root), _out(spark, "elastic_net_price_model")).predictions


def coefficient_table(spark: SparkSession, root: str) -> DataFrame:
    """Named elastic-net coefficients, one-hot levels included, largest first."""
    run = pricing.run_elastic_net(load_tables(spark, root), _out(spark, "coefficient_table"))
    return pricing.coefficient_frame(spark, run.fit)


def grid_search_cv(spark: SparkSession, root: str) -> DataFrame:
    """Every elastic-net candidate's fold MAEs, mean, spread and rank."""
    run = pricing.run_elastic_net(load_tables(spark, root), _out(spark, "grid_search_cv"))
    return report_frame(spark, run.search.table_rows()).orderBy("candidate")


def shuffle_guard(spark: SparkSession, root: str) -> DataFrame:
    """Test R squared of the elastic-net search repeated on permuted training labels."""
    return pricing.shuffle_guard(load_tables(spark, root), _out(spark, "shuffle_guard"))


def decision_tree_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the depth-tuned regression tree per (sale, dealer)."""
    return pricing.run_tree_model(load_tables(spark, root), _out(spark, "decision_tree_price_model"),
                                  "tree").predictions


def random_forest_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the tuned random forest per (sale, dealer)."""
    return pricing.run_tree_model(load_tables(spark, root), _out(spark, "random_forest_price_model"),
                                  "forest").predictions


def tfidf_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length TF-IDF weights of artwork descriptions over a 300-term vocabulary."""
    return textmart.tfidf_descriptions(load_tables(spark, root))


def pca_text_components(spark: SparkSession, root: str) -> DataFrame:
    """Centred projection of description TF-IDF on its top 24 principal components."""
    return textmart.pca_text_components(load_tables(spark, root))


def text_feature_mart(spark: SparkSession, root: str) -> DataFrame:
    """Per artwork: standardised signals and text components fitted on training artists."""
    return textmart.text_feature_mart(load_tables(spark, root))


def neural_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-sale predictions of the early-stopped network; history and weights go to the run folder."""
    return textmart.run_network(load_tables(spark, root), _out(spark, "neural_price_model")).predictions


def stack_table(spark: SparkSession, root: str) -> DataFrame:
    """Per artwork: first log price, mean base-model predictions and split stage."""
    t = load_tables(spark, root)
    base = valuations.base_predictions(t)
    return valuations.stack_table(t, base)


def stacked_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Per stacked artwork: stage, first log price and the stack's prediction."""
    t = load_tables(spark, root)
    base = valuations.base_predictions(t)
    run = valuations.fit_stack(valuations.stack_table(t, base))
    return run.scored.select("artwork_id", "stage", "y", "y_pred_log")


def publish_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Stacked valuations with 80% intervals, published as a new snapshot by upsert."""
    return valuations.publish_valuations(load_tables(spark, root), _out(spark, "publish_valuations"))


def valuation_run(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """End-to-end run from raw tables to the published snapshot.

    A stopped run called again with the same ``run_id`` goes on after its last finished stage.
    """
    return valuations.valuation_run(load_tables(spark, root), run_dir(spark, "valuation_run", run_id))


def upsert_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Publish valuations from sales up to 2019, then upsert those from all sales: the new snapshot."""
    t = load_tables(spark, root)
    store = os.path.join(_out(spark, "upsert_valuations"), "snapshots")
    first = dt.datetime(2020, 1, 1)
    later = dt.datetime(2026, 1, 1)
    valuations.upsert_valuations(spark, store, valuations.sale_valuations(t, 2019, first))
    return valuations.upsert_valuations(spark, store, valuations.sale_valuations(t, 2025, later))


def lookup_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Look up every artwork id named by artworks or auctions, known or not, in a fresh snapshot."""
    t = load_tables(spark, root)
    store = os.path.join(_out(spark, "lookup_valuations"), "snapshots")
    snap = valuations.upsert_valuations(spark, store, valuations.sale_valuations(t, 2025, dt.datetime(2026, 1, 1)))
    ids = t["artworks"].select("artwork_id").unionByName(t["auctions"].select("artwork_id"))
    return valuations.lookup_valuations(snap, ids)


def list_valuations(spark: SparkSession, root: str) -> DataFrame:
    """Up to 100 current valuations in artwork id order, from a fresh snapshot."""
    t = load_tables(spark, root)
    store = os.path.join(_out(spark, "list_valuations"), "snapshots")
    snap = valuations.upsert_valuations(spark, store, valuations.sale_valuations(t, 2025, dt.datetime(2026, 1, 1)))
    return valuations.list_valuations(snap, 100)


def ingest_lots(spark: SparkSession, root: str) -> DataFrame:
    """Checked, de-duplicated lot table; bid records of unknown lots go to quarantine."""
    return ingest.ingest_lots(spark, os.path.join(root, "auctions.parquet"), os.path.join(root, "bid_data.parquet"),
                              _out(spark, "ingest_lots"))


def entity_score_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every market and basic score table for one year and timestamp, written out."""
    return refresh.refresh_scores(load_tables(spark, root), _out(spark, "entity_score_refresh"), 2025,
                                  dt.datetime(2026, 1, 1))


def model_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per price model: rows, chosen parameters, CV and test metrics, and the guard R squared."""
    t = load_tables(spark, root)
    out = _out(spark, "model_report")

    def net() -> dict:
        r = textmart.run_network(t, os.path.join(out, "network")).report
        return {"model": r["model"], "n_train": r["n_train"], "n_test": r["n_validation"], "best_params": {"best_epoch": r["best_epoch"]},
                "test_mae_log": r["val_mae_log"], "test_r2_log": r["val_r2_log"], "test_within_20": r["val_within_20"]}

    def stack() -> dict:
        run = valuations.fit_stack(valuations.stack_table(t, valuations.base_predictions(t)))
        sizes = {r["stage"]: r["count"] for r in run.scored.groupBy("stage").count().collect()}
        return {"model": "stack", "n_train": sizes.get("train", 0), "n_test": run.metrics["n"], "best_params": {"alpha": run.alpha, "l1_ratio": run.l1_ratio},
                "cv_mae": sum(run.search.fold_mae[run.search.best]) / len(run.search.fold_mae[run.search.best]),
                **{f"test_{name}": run.metrics[name] for name in ("mae_log", "r2_log", "within_20")}}
    models = {
        "linear": lambda: pricing.run_elastic_net(t, os.path.join(out, "linear")).report,
        "guard": lambda: pricing.shuffle_guard(t, os.path.join(out, "guard")).first(),
        "forest": lambda: pricing.run_tree_model(t, os.path.join(out, "forest"), "forest").report,
        "tree": lambda: pricing.run_tree_model(t, os.path.join(out, "tree"), "tree").report, "network": net, "stack": stack,
    }
    with ThreadPoolExecutor(len(models)) as pool:  # they share the marts and wait for each other there
        reports = dict(zip(models, pool.map(lambda model: model(), models.values()), strict=True))
    linear = dict(reports["linear"], guard_r2_log=reports["guard"]["guard_r2_log"])
    return report_frame(spark, [linear, *(reports[name] for name in ("tree", "forest", "network", "stack"))])


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the tuned elastic net, reload it, and score the test sales with both; the columns must agree."""
    t = load_tables(spark, root)
    out = _out(spark, "model_roundtrip")
    run = pricing.run_elastic_net(t, out)
    return pricing.roundtrip_check(run, out)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def house_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the readers' table of house scores, with bid counts filled from individual bids, and read it back."""
    path = os.path.join(_out(spark, "house_score_table"), "scores")
    houses.house_report(load_tables(spark, root), 2025, _now()).write.parquet(path)
    return spark.read.parquet(path)


def gallery_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the readers' table of dealer and gallery scores, and read it back."""
    path = os.path.join(_out(spark, "gallery_score_table"), "scores")
    dealers.gallery_report(load_tables(spark, root), 2025, _now()).write.parquet(path)
    return spark.read.parquet(path)


def unsold_artwork_valuations(spark: SparkSession, root: str) -> DataFrame:
    """What are artworks worth that were never sold? Values with 80% bounds, also for the held-out works that set them."""
    return appraisal.value_unsold(load_tables(spark, root), _out(spark, "unsold_artwork_valuations"))


def valuation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well would each price model have predicted 2020 to 2025, year by year, from the past alone?"""
    return backtest.valuation_backtest(load_tables(spark, root))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """How have prices moved, judged by works that were sold more than once?"""
    return market.repeat_sales_index(load_tables(spark, root))


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Which five sales would an appraiser compare each artwork with?"""
    return market.comparable_sales(load_tables(spark, root))


def owner_portfolio_values(spark: SparkSession, root: str) -> DataFrame:
    """What do museums and collectors hold, and is it insured for what it's worth?"""
    return market.owner_portfolio_values(load_tables(spark, root))


def answered_requests(spark: SparkSession, root: str) -> DataFrame:
    """The published valuation for each request of a batch."""
    t = load_tables(spark, root)
    return valuations.answer_requests(t["valuations"], t["valuation_requests"])


def annual_market_report(spark: SparkSession, root: str) -> DataFrame:
    """How did the market do, by year, region and medium?"""
    return reports.annual_market_report(load_tables(spark, root))


def published_valuation_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Did published values hold up in the sales that followed?"""
    return reports.published_valuation_accuracy(load_tables(spark, root))


def wartime_ownership_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When, from 1933 to 1945, is it unknown who owned an artwork?"""
    return reports.ownership_gaps(load_tables(spark, root))


def sale_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What did the history of artwork, artist and house say on the eve of each sale?"""
    return history.eve_of_sale(load_tables(spark, root))


def price_explanations(spark: SparkSession, root: str) -> DataFrame:
    """What do size, medium, signature, artist, house and date add to each sale's price estimate?"""
    return explain.price_explanations(load_tables(spark, root))


def artist_museum_closeness(spark: SparkSession, root: str) -> DataFrame:
    """How close does each artist stand to museums, through those who held the works?"""
    return closeness.artist_museum_closeness(load_tables(spark, root))
