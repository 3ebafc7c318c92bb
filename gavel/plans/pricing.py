"""Price models: elastic net on the linear mart, a tree and a forest on the tree mart.

Each model trains on sales dated up to ``end_year`` and predicts every sale dated
later. Its penalty or depth is chosen by the lowest mean validation MAE over five
time-ordered folds of the training sales, then it is refitted on all training
sales. The fitted ``PipelineModel`` (input preparation and regressor), its
feature list, the search results and a report are written under ``out_dir``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.models import linear, tuning
from gavel.models.evaluate import regression_metrics, report_frame, residual_table
from gavel.models.forests import ForestGrower
from gavel.models.growing import TreeGrower
from gavel.models.preprocess import fit_preparation
from gavel.operators.normalize import materialize
from gavel.operators.ranking import global_positions, seeded_hash
from gavel.plans import marts
from gavel.plans.splits import temporal_split
from gavel.session import run_dir

LINEAR_NUMERIC = ["log_area", "age", "signed_flag", "reserve_gt0", "auction_house_score", "house_volatility",
                  "artist_score", "artist_volatility", "provenance_score", "provenance_volatility"]
LINEAR_CATEGORICAL = ["medium", "region", "season_q"]

TREE_NUMERIC = ["log_area", "log_volume", "artwork_age", "signed_flag", "reserve_gt0", "log_insurance",
                "dealer_avg_earnings", "ownership_count", "loan_count", "provenance_count",
                "auction_house_rating"]
TREE_CATEGORICAL = ["medium", "nationality", "season_q", "location"]

# MLlib's deepest tree; the search's "unlimited" depth.
DEEPEST = 30
# Every leaf holds at least this share of the training rows, so the fitted model stays small
# however many sales there are: 100,000 leaves for a tree, 200 for each of a forest's many.
SMALLEST_LEAF = {"tree": 1e-5, "forest": 0.005}


@dataclass
class SplitSales:
    """Training rows ranked in time order, and test rows."""

    train: DataFrame
    test: DataFrame


def split_sales(mart: DataFrame, end_year: int, order: list[str]) -> SplitSales:
    """Temporal split of a mart (fails on an empty side); training rows get time positions."""
    s = temporal_split(mart, end_year).withColumn("y", F.col("y_log_price"))
    s = materialize(s)
    train = global_positions(s.filter(F.col("stage") == "train"), order)
    return SplitSales(train, s.filter(F.col("stage") == "test"))


def _write(df: DataFrame, out_dir: str | None, name: str, fmt: str = "parquet") -> None:
    if out_dir is None:
        return
    path = os.path.join(out_dir, name)
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path, ignoreNullFields=False)
    else:
        w.parquet(path)


@dataclass
class LinearRun:
    search: tuning.Search
    fit: tuning.ElasticNetFit
    predictions: DataFrame
    report: dict
    sales: SplitSales


def run_elastic_net(t: Mapping[str, DataFrame], out_dir: str | None, end_year: int = 2019,
                    alphas=None, ratios=None, year: int = 2025, label_column: str = "y",
                    sales: SplitSales | None = None, mart: DataFrame | None = None) -> LinearRun:
    """Tune, refit and evaluate the elastic net; write its artifacts under ``out_dir``."""
    spark = t["artworks"].sparkSession
    alphas = alphas or linear.default_alphas()
    ratios = ratios or linear.DEFAULT_L1_RATIOS
    if sales is None:
        mart = mart if mart is not None else marts.linear_feature_mart(t, year)
        sales = split_sales(mart, end_year, ["sale_date", "auction_id", "bid_data_id"])
    search = tuning.search_elastic_net(sales.train, LINEAR_NUMERIC, LINEAR_CATEGORICAL, alphas, ratios,
                                       label=label_column)
    best = search.params[search.best]
    fit = tuning.fit_elastic_net(sales.train, LINEAR_NUMERIC, LINEAR_CATEGORICAL, best["alpha"],
                                 best["l1_ratio"], label=label_column)
    scored = fit.model.transform(sales.test).select("bid_data_id", "artwork_id", "auction_id", "sale_date",
                                                    "y", "y_pred_log")
    scored = materialize(scored)
    metrics = regression_metrics(scored, "y", "y_pred_log")
    report = {
        "model": "elastic_net", "n_train": sales.train.count(), "n_test": metrics["n"],
        "best_params": {"alpha": best["alpha"], "l1_ratio": best["l1_ratio"]},
        "cv_mae": float(sum(search.fold_mae[search.best]) / len(search.fold_mae[search.best])),
        "test_mae_log": metrics["mae_log"], "test_r2_log": metrics["r2_log"],
        "test_within_20": metrics["within_20"],
    }
    predictions = scored.select("bid_data_id", "artwork_id", "y_pred_log")
    if out_dir is not None:
        fit.model.write().overwrite().save(os.path.join(out_dir, "model"))
        _write(spark.createDataFrame([(i, n) for i, n in enumerate(fit.prepared.feature_names)],
                                     "slot long, feature string"), out_dir, "features")
        _write(coefficient_frame(spark, fit), out_dir, "coefficients", "csv")
        _write(residual_table(scored, "y", "y_pred_log"), out_dir, "residuals", "csv")
        _write(report_frame(spark, search.table_rows()), out_dir, "cv_results", "csv")
        _write(report_frame(spark, [report]), out_dir, "report", "json")
        _write(predictions, out_dir, "predictions")
    return LinearRun(search, fit, predictions, report, sales)


def coefficient_frame(spark: SparkSession, fit: tuning.ElasticNetFit) -> DataFrame:
    """Feature names, one-hot levels included, with coefficients, largest first."""
    rows = [(name, coef) for name, coef in fit.coefficients]
    df = spark.createDataFrame(rows, "feature string, coefficient double")
    return df.orderBy(F.col("coefficient").desc(), F.col("feature").asc())


def permuted_labels(train: DataFrame, seed: int, label: str = "y") -> DataFrame:
    """Training rows with their labels shuffled: row i takes the label of the row ranked i by another hash.

    Two independent seeded orders are joined on the rank, which is unique, so the
    shuffle is an even, skew-free exchange.
    """
    a = global_positions(train.withColumn("_h", seeded_hash("bid_data_id", seed)), ["_h", "bid_data_id"], "_r")
    b = global_positions(train.select("bid_data_id", F.col(label).alias("_y"))
                         .withColumn("_h", seeded_hash("bid_data_id", seed + 1)), ["_h", "bid_data_id"], "_r")
    return (a.drop(label, "_h").join(b.select("_r", "_y"), "_r", "inner")
            .withColumnRenamed("_y", label).drop("_r"))


def shuffle_guard(t: Mapping[str, DataFrame], out_dir: str | None, seed: int = 42, end_year: int = 2019,
                  alphas=None, ratios=None) -> DataFrame:
    """Repeat the elastic-net search on permuted training labels; test R squared should be near 0."""
    spark = t["artworks"].sparkSession
    mart = marts.linear_feature_mart(t)
    sales = split_sales(mart, end_year, ["sale_date", "auction_id", "bid_data_id"])
    shuffled = materialize(permuted_labels(sales.train, seed))
    guard = run_elastic_net(t, None, end_year, alphas, ratios,
                            sales=SplitSales(shuffled, sales.test))
    row = {"seed": seed, "n_train": guard.report["n_train"], "n_test": guard.report["n_test"],
           "alpha": guard.fit.alpha, "l1_ratio": guard.fit.l1_ratio,
           "guard_r2_log": guard.report["test_r2_log"], "guard_mae_log": guard.report["test_mae_log"]}
    out = report_frame(spark, [row])
    _write(out, out_dir, "shuffle_guard", "json")
    return out


def tree_grid(kind: str) -> list[dict]:
    if kind == "tree":
        return [{"maxDepth": d} for d in (5, 10, 20, DEEPEST)]
    return [{"numTrees": n, "maxDepth": d} for n in (50, 100, 200) for d in (10, 20, DEEPEST)]


def _tree_estimator(kind: str, params: dict, seed: int, label: str = "y"):
    if kind == "tree":
        return TreeGrower(params["maxDepth"], SMALLEST_LEAF[kind], seed=seed, label=label)
    return ForestGrower(params["numTrees"], params["maxDepth"], SMALLEST_LEAF[kind], seed=seed, label=label)


@dataclass
class TreeRun:
    search: tuning.Search
    predictions: DataFrame
    report: dict
    model: PipelineModel
    sales: SplitSales


def run_tree_model(t: Mapping[str, DataFrame], out_dir: str | None, kind: str = "tree", seed: int = 42,
                   end_year: int = 2019, grid: list[dict] | None = None,
                   mart: DataFrame | None = None) -> TreeRun:
    """Tune a regression tree (``kind='tree'``) or forest (``'forest'``) on the tree mart.

    Rows are (sale, dealer) pairs; training rows are ordered by sale date,
    auction, bid record and dealer.
    """
    spark = t["artworks"].sparkSession
    mart = mart if mart is not None else marts.tree_feature_mart(t)
    sales = split_sales(mart, end_year, ["sale_date", "auction_id", "bid_data_id",
                                         F.col("dealer_id").asc_nulls_first()])
    grid = grid or tree_grid(kind)
    folder = out_dir or run_dir(spark, f"{kind}-search")
    search = tuning.search_trees(sales.train, TREE_NUMERIC, TREE_CATEGORICAL, grid,
                                 lambda p: _tree_estimator(kind, p, seed), os.path.join(folder, "search"))
    best = grid[search.best]
    prep = fit_preparation(sales.train, TREE_NUMERIC, TREE_CATEGORICAL)
    model = _tree_estimator(kind, best, seed).fit(prep.model.transform(sales.train)).setPredictionCol("y_pred_log")
    full = PipelineModel(stages=[*prep.model.stages, model])
    scored = materialize(full.transform(sales.test).select("bid_data_id", "dealer_id", "artwork_id", "y",
                                                            "y_pred_log"))
    metrics = regression_metrics(scored, "y", "y_pred_log")
    report = {"model": "decision_tree" if kind == "tree" else "random_forest",
              "n_train": sales.train.count(), "n_test": metrics["n"], "best_params": best,
              "cv_mae": float(sum(search.fold_mae[search.best]) / len(search.fold_mae[search.best])),
              "test_mae_log": metrics["mae_log"], "test_r2_log": metrics["r2_log"],
              "test_within_20": metrics["within_20"]}
    predictions = scored.select("bid_data_id", "dealer_id", "y_pred_log")
    if out_dir is not None:
        full.write().overwrite().save(os.path.join(out_dir, "model"))
        _write(report_frame(spark, search.table_rows()), out_dir, "cv_results", "csv")
        _write(report_frame(spark, [report]), out_dir, "report", "json")
        _write(predictions, out_dir, "predictions")
    return TreeRun(search, predictions, report, full, sales)


def roundtrip_check(run: LinearRun, out_dir: str) -> DataFrame:
    """Reload the saved model and feature list and score the test sales with both models.

    Returns per sale the fitted and the reloaded prediction and whether they are
    identical; the feature list read back must equal the fitted one.
    """
    spark = run.sales.test.sparkSession
    loaded = PipelineModel.load(os.path.join(out_dir, "model"))
    names = [r["feature"] for r in spark.read.parquet(os.path.join(out_dir, "features")).orderBy("slot").collect()]
    if names != run.fit.prepared.feature_names:
        raise ValueError("the saved feature list differs from the fitted one")
    a = run.fit.model.transform(run.sales.test).select("bid_data_id", F.col("y_pred_log").alias("fitted"))
    b = loaded.transform(run.sales.test).select("bid_data_id", F.col("y_pred_log").alias("reloaded"))
    j = a.join(b, "bid_data_id", "inner")
    return j.withColumn("identical", F.col("fitted") == F.col("reloaded"))
