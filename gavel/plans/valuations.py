"""Stacked valuations: base-model predictions, the stack, its interval, and the published snapshot.

The stack is an elastic net over three base models' mean log-price predictions
per artwork (used unscaled), tuned over five shuffled folds of artworks. Its
80% interval half-width q is the 0.8 quantile of absolute log residuals on the
test artworks. A valuation is e^p - 1 with bounds e^(p - q) - 1 and
e^(p + q) - 1.

Valuations are published as versions of a bucketed snapshot (``operators.snapshots``): an
upsert rewrites only the buckets of its artworks. Lookups and listings read the latest version.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.models import linear, stacking, tuning
from gavel.models.evaluate import regression_metrics, report_frame
from gavel.models.preprocess import assemble_only, fit_preparation
from gavel.operators import snapshots
from gavel.operators.normalize import materialize
from gavel.operators.quantiles import column_quantiles
from gavel.operators.ranking import hash_positions, seeded_hash
from gavel.plans import appraisal, marts, pricing, textmart
from gavel.plans.lots import first_sale_per_artwork, price_targets
from gavel.plans.splits import artwork_holdout_split

BASE_MODELS = ["pred_linear", "pred_tree", "pred_network"]
VALUATION_COLUMNS = ["artwork_id", "ensemble_value", "lower_bound", "upper_bound", "confidence", "fetched_at"]


def mean_prediction(preds: DataFrame, name: str) -> DataFrame:
    """One mean log prediction per artwork."""
    return preds.groupBy("artwork_id").agg(F.avg("y_pred_log").alias(name))


def base_predictions(t: Mapping[str, DataFrame], seed: int = 42, marts_in: Mapping[str, DataFrame] | None = None,
                     folds: int = 5) -> dict[str, DataFrame]:
    """Every sale scored by the three base models, as (artwork_id, y_pred_log) tables.

    Artworks are dealt to folds, and the models that score a sale were fitted without any
    sale of its fold, so the stack learns how far they can be trusted on new works.
    """
    given = marts_in or {}

    def learnt(name: str, mart: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
        fold = (F.conv(F.left(seeded_hash("artwork_id", seed), F.lit(8)), 16, 10).cast("long") % folds).cast("int")
        mart = materialize(mart.withColumn("fold", fold))
        prepared = fit_preparation(mart, numeric, categorical)
        rows = materialize(prepared.model.transform(mart).select("artwork_id", "fold", "y", "features"))
        unseen = stacking.out_of_fold([name], folds, lambda _: rows, "artwork_id", seed)
        return materialize(unseen.select("artwork_id", F.col(name).alias("y_pred_log")))

    def linear_part() -> DataFrame:
        mart = given.get("linear")
        mart = marts.linear_feature_mart(t) if mart is None else mart
        return learnt("elastic_net", mart.withColumn("y", F.col("y_log_price")), pricing.LINEAR_NUMERIC, pricing.LINEAR_CATEGORICAL)

    def tree_part() -> DataFrame:
        mart = given.get("tree")
        mart = marts.tree_feature_mart(t) if mart is None else mart
        return learnt("decision_tree", mart.withColumn("y", F.col("y_log_price")), pricing.TREE_NUMERIC, pricing.TREE_CATEGORICAL)

    def network_part() -> DataFrame:
        mart = given.get("text")
        mart = textmart.text_feature_mart(t, seed) if mart is None else mart
        signals = [c for c in mart.columns if c.startswith(("num_", "text_"))]
        sales = price_targets(t).select("artwork_id", F.log1p("final_price").alias("y"))
        return learnt(stacking.NETWORK, sales.join(mart.select("artwork_id", *signals), "artwork_id"), signals, [])
    with ThreadPoolExecutor(3) as pool:
        parts = [pool.submit(part) for part in (linear_part, tree_part, network_part)]
        return dict(zip(BASE_MODELS, (p.result() for p in parts), strict=True))


def stack_table(t: Mapping[str, DataFrame], base: Mapping[str, DataFrame], seed: int = 42) -> DataFrame:
    """Per artwork: first log price, the three mean predictions, and its split stage; incomplete rows dropped."""
    target = first_sale_per_artwork(t).select("artwork_id", F.col("y_true").alias("y"))
    out = target
    for name in BASE_MODELS:
        out = out.join(mean_prediction(base[name], name), "artwork_id", "inner")
    split = artwork_holdout_split(t, seed)
    out = out.join(split, "artwork_id", "left")
    return out.dropna(subset=["y", *BASE_MODELS, "stage"])


def kfold_pairs(train: DataFrame, key: str, seed: int, k: int = 5) -> list[tuning.Fold]:
    """k shuffled folds of near-equal size over the keys; each validates on one fold."""
    ranked = materialize(hash_positions(train, key, seed).withColumn("_fold", F.col("position") % k))
    return [tuning.Fold(ranked.filter(F.col("_fold") != f), ranked.filter(F.col("_fold") == f)) for f in range(k)]


@dataclass
class StackRun:
    model: PipelineModel
    alpha: float
    l1_ratio: float
    q: float
    mean_abs: float
    metrics: dict
    search: tuning.Search
    scored: DataFrame


def fit_stack(stack: DataFrame, seed: int = 42, alpha_level: float = 0.2, alphas=None, ratios=None,
              k: int = 5) -> StackRun:
    """Tune the stacking elastic net on training artworks; calibrate the interval on test artworks."""
    alphas = alphas or linear.default_alphas()
    ratios = ratios or linear.DEFAULT_L1_RATIOS
    stack = materialize(stack)
    train = stack.filter(F.col("stage") == "train")
    test = stack.filter(F.col("stage") == "test")
    prepare = lambda df: assemble_only(df, BASE_MODELS)
    search = tuning.search_elastic_net_folds(kfold_pairs(train, "artwork_id", seed, k),
                                             lambda fold: prepare(fold.train), alphas, ratios)
    best = search.params[search.best]
    fit = tuning.fit_elastic_net(train, BASE_MODELS, [], best["alpha"], best["l1_ratio"], prepare=prepare)
    scored = materialize(fit.model.transform(stack))
    tested = scored.filter(F.col("stage") == "test").withColumn("_r", F.abs(F.col("y") - F.col("y_pred_log")))
    q, = column_quantiles(tested, "_r", [1.0 - alpha_level])
    mean_abs = tested.select(F.avg("_r")).first()[0]
    metrics = regression_metrics(tested, "y", "y_pred_log")
    return StackRun(fit.model, best["alpha"], best["l1_ratio"], float(q) if q is not None else 0.0,
                    float(mean_abs or 0.0), metrics, search, scored)


def value_artworks(scored: DataFrame, q: float, alpha_level: float, fetched_at: dt.datetime) -> DataFrame:
    """Valuation rows from log-price predictions and an interval half-width q."""
    p = F.col("y_pred_log")
    return scored.select("artwork_id", F.expm1(p).alias("ensemble_value"),
                         F.expm1(p - F.lit(q)).alias("lower_bound"), F.expm1(p + F.lit(q)).alias("upper_bound"),
                         F.lit(1.0 - alpha_level).alias("confidence"),
                         F.lit(fetched_at).cast("timestamp").alias("fetched_at"))


# ---- the snapshot store ----------------------------------------------------------------------

def current_snapshot(spark: SparkSession, store: str) -> DataFrame | None:
    return snapshots.current(spark, store)


def upsert_valuations(spark: SparkSession, store: str, updates: DataFrame) -> DataFrame:
    """Replace or insert valuations by artwork_id and publish them as the next snapshot version.

    Among several updates of one artwork the latest ``fetched_at`` wins (ties by
    value). Running the same upsert twice gives the same rows.
    """
    latest = F.max_by(F.struct(*VALUATION_COLUMNS[1:]), F.struct("fetched_at", "ensemble_value")).alias("v")
    ups = materialize(updates.filter(F.col("artwork_id").isNotNull()).groupBy("artwork_id").agg(latest).select("artwork_id", "v.*"))
    return snapshots.upsert(spark, store, ups, "artwork_id")


def lookup_valuations(snapshot: DataFrame, ids: DataFrame) -> DataFrame:
    """Valuation of each requested id; unknown ids are reported with found=false and confidence 0."""
    req = ids.select("artwork_id").filter(F.col("artwork_id").isNotNull()).distinct()
    j = req.join(snapshot.select(*VALUATION_COLUMNS), "artwork_id", "left")
    return j.select("artwork_id", F.col("ensemble_value").isNotNull().alias("found"), "ensemble_value",
                    "lower_bound", "upper_bound", F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
                    "fetched_at")


def answer_requests(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """One row for each request, found or not; an id must match to the letter.

    Very many requests for one artwork are no more than a skewed join, which adaptive execution splits.
    """
    stored = snapshot.select(F.col("artwork_id").alias("_id"), "ensemble_value", "lower", "upper", "confidence", "fetched_at")
    return requests.join(stored, F.col("artwork_id") == F.col("_id"), "left").select(
        "request_id", "artwork_id", F.col("_id").isNotNull().alias("found"), "ensemble_value", "lower", "upper",
        F.coalesce("confidence", F.lit(0.0)).alias("confidence"), "fetched_at")


def list_valuations(snapshot: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` valuations in artwork id order (each task keeps its first ``limit``)."""
    return snapshot.select(*VALUATION_COLUMNS).orderBy("artwork_id").limit(limit)


# ---- a simple valuation source for the snapshot jobs -------------------------------------------

def sale_valuations(t: Mapping[str, DataFrame], up_to_year: int, fetched_at: dt.datetime,
                    alpha_level: float = 0.2) -> DataFrame:
    """Valuations from each artwork's mean log sale price up to a year, with an interval
    calibrated on the absolute deviations of the sales from their artwork's mean."""
    from gavel.plans.lots import lot_table
    sales = (lot_table(t).filter((F.col("final_price") > 0) & F.col("sale_date").isNotNull()
                                 & (F.year("sale_date") <= up_to_year))
             .select("artwork_id", F.log1p("final_price").alias("y")))
    per = sales.groupBy("artwork_id").agg(F.avg("y").alias("y_pred_log"))
    dev = sales.join(per, "artwork_id").withColumn("_r", F.abs(F.col("y") - F.col("y_pred_log")))
    q, = column_quantiles(dev, "_r", [1.0 - alpha_level])
    return value_artworks(per, float(q or 0.0), alpha_level, fetched_at)


# ---- publishing the stacked valuations -------------------------------------------------------

def publish_valuations(t: Mapping[str, DataFrame], out_dir: str, seed: int = 42, alpha_level: float = 0.2,
                       fetched_at: dt.datetime | None = None) -> DataFrame:
    """Value every artwork, add the interval, and upsert the snapshot.

    Sold works are valued by the tuned stack, the others by models that need no sale.
    """
    spark = t["artworks"].sparkSession
    fetched_at = fetched_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = base_predictions(t, seed)
    stack = stack_table(t, base, seed)
    run = fit_stack(stack, seed, alpha_level)
    run.model.write().overwrite().save(os.path.join(out_dir, "stack", "model"))
    report = {"model": "stack", "alpha": run.alpha, "l1_ratio": run.l1_ratio, "q": run.q,
              "factor": math.exp(run.q), "mean_abs": run.mean_abs, **run.metrics}
    report_frame(spark, [report]).write.mode("overwrite").json(os.path.join(out_dir, "stack", "report"))
    values = value_artworks(run.scored, run.q, alpha_level, fetched_at)
    others = appraisal.value_unsold(t, os.path.join(out_dir, "unsold"), seed, alpha_level).join(values, "artwork_id", "left_anti").select(
        "artwork_id", "ensemble_value", F.col("lower").alias("lower_bound"), F.col("upper").alias("upper_bound"), "confidence",
        F.lit(fetched_at).cast("timestamp").alias("fetched_at"))
    return upsert_valuations(spark, os.path.join(out_dir, "snapshots"), values.unionByName(others))


# ---- the end-to-end run ----------------------------------------------------------------------

def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stage(spark: SparkSession, run: str, name: str, build, partition_by: str | None = None) -> DataFrame:
    """A stage's table: read it back when a finished copy exists, else build and write it first.

    With ``partition_by`` the table is laid out in one folder per value, so a
    reader filtering on that column reads only its folders.
    """
    path = os.path.join(run, name)
    if not _done(spark, path):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def valuation_run(t: Mapping[str, DataFrame], run: str, year: int = 2025, seed: int = 42,
                  alpha_level: float = 0.2, created_at: dt.datetime | None = None) -> DataFrame:
    """Raw tables to published valuations; every stage is written under ``run`` and reused on restart.

    Stopping the run at any point and calling it again with the same folder
    resumes after the last finished stage.
    """
    from gavel.plans import refresh

    spark = t["artworks"].sparkSession
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    scores = refresh.score_tables(t, year, created_at)
    house = stage(spark, run, "scores/house", scores["house_scores"])
    artist = stage(spark, run, "scores/artist", scores["artist_scores"])
    prov = stage(spark, run, "scores/provenance", scores["provenance_scores"])
    house_in = house.select("auction_house_id", "auction_house_score",
                            F.col("volatility_score").alias("house_volatility"))
    artist_in = artist.select("artist_id", F.col("reputation_score").alias("artist_score"),
                              F.col("volatility_score").alias("artist_volatility"))
    prov_in = prov.select("artwork_id", F.col("prov_score").alias("provenance_score"),
                          F.col("volatility_score").alias("provenance_volatility"))
    given = {
        "linear": stage(spark, run, "marts/linear",
                        lambda: marts.linear_feature_mart(t, year, house_in, artist_in, prov_in)),
        "tree": stage(spark, run, "marts/tree", lambda: marts.tree_feature_mart(t)),
        "text": stage(spark, run, "marts/text", lambda: textmart.text_feature_mart(t, seed)),
    }
    names = ["pred_linear", "pred_tree", "pred_network"]
    if all(_done(spark, os.path.join(run, "base", n)) for n in names):
        base = {n: spark.read.parquet(os.path.join(run, "base", n)) for n in names}
    else:
        computed = base_predictions(t, seed, given)
        base = {n: stage(spark, run, f"base/{n}", lambda n=n: computed[n]) for n in names}
    stack = stage(spark, run, "stack/table", lambda: stack_table(t, base, seed), partition_by="stage")
    store = os.path.join(run, "snapshots")
    if current_snapshot(spark, store) is not None and _done(spark, os.path.join(run, "stack", "report")):
        return current_snapshot(spark, store)
    fitted = fit_stack(stack, seed, alpha_level)
    fitted.model.write().overwrite().save(os.path.join(run, "stack", "model"))
    values = value_artworks(fitted.scored, fitted.q, alpha_level, created_at)
    out = upsert_valuations(spark, store, values)
    report = {"model": "stack", "alpha": fitted.alpha, "l1_ratio": fitted.l1_ratio, "q": fitted.q,
              "mean_abs": fitted.mean_abs, **fitted.metrics}
    report_frame(spark, [report]).write.mode("overwrite").json(os.path.join(run, "stack", "report"))
    return out
