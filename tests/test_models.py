import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from gavel import jobs
from gavel.plans import pricing, valuations
from gavel.sources import load_tables
from tests.conftest import data_root


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 1.5 * x[:, 0] - 2.0 * x[:, 1] + 0.3 * x[:, 2] + 4.0 + rng.normal(scale=0.5, size=n)
    rows = [(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, ["features", "y"]), x, y


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "snapshots")
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    schema = "artwork_id string, ensemble_value double, lower_bound double, upper_bound double, " \
             "confidence double, fetched_at timestamp"
    first = spark.createDataFrame([("A", 1.0, 0.5, 2.0, 0.8, t0), ("B", 2.0, 1.0, 4.0, 0.8, t0)], schema)
    valuations.upsert_valuations(spark, store, first)
    upd = spark.createDataFrame([("B", 3.0, 1.5, 6.0, 0.8, t1), ("C", 5.0, 2.0, 9.0, 0.8, t1),
                                 ("C", 4.0, 2.0, 9.0, 0.8, t0)], schema)
    snap = valuations.upsert_valuations(spark, store, upd)
    got = {r["artwork_id"]: r["ensemble_value"] for r in snap.collect()}
    assert got == {"A": 1.0, "B": 3.0, "C": 5.0}
    again = valuations.upsert_valuations(spark, store, upd)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))
    ids = spark.createDataFrame([("A",), ("Z",), (None,)], "artwork_id string")
    look = {r["artwork_id"]: (r["found"], r["confidence"]) for r in valuations.lookup_valuations(snap, ids).collect()}
    assert look == {"A": (True, 0.8), "Z": (False, 0.0)}
    listed = [r["artwork_id"] for r in valuations.list_valuations(snap, 2).collect()]
    assert listed == ["A", "B"]


def test_stack_recovers_planted_blend_and_interval(spark):
    rng = np.random.default_rng(5)
    n = 600
    base = rng.normal(10, 1, size=n)
    p1, p2, p3 = base + rng.normal(0, .3, n), base + rng.normal(0, .3, n), rng.normal(10, 1, n)
    y = 0.5 * p1 + 0.5 * p2 + rng.normal(0, .1, n)
    rows = [(f"W{i}", float(y[i]), float(p1[i]), float(p2[i]), float(p3[i]), "test" if i % 5 == 0 else "train")
            for i in range(n)]
    stack = spark.createDataFrame(rows, "artwork_id string, y double, pred_linear double, pred_tree double, "
                                        "pred_network double, stage string")
    run = valuations.fit_stack(stack, alphas=[0.001, 0.01], ratios=[0.5])
    coefs = run.model.stages[-1].coefficients.toArray()
    assert coefs[0] == pytest.approx(0.5, abs=0.1) and coefs[1] == pytest.approx(0.5, abs=0.1)
    assert abs(coefs[2]) < 0.05
    test = run.scored.filter(F.col("stage") == "test").toPandas()
    assert run.q == pytest.approx(np.quantile(np.abs(test["y"] - test["y_pred_log"]), 0.8))
    vals = valuations.value_artworks(run.scored, run.q, 0.2, dt.datetime(2026, 1, 1)).toPandas()
    assert (vals["lower_bound"] <= vals["ensemble_value"]).all() and (vals["ensemble_value"] <= vals["upper_bound"]).all()


def test_price_tree_beats_the_mean_of_training_sales(spark):
    tables = load_tables(spark, data_root("sf0.001"))
    run = pricing.run_tree_model(tables, None, grid=[{"maxDepth": 5}, {"maxDepth": 10}])
    baseline = jobs.baseline_metrics(spark, data_root("sf0.001")).first()["mae_log"]
    assert run.report["test_mae_log"] < 0.9 * baseline
    assert run.predictions.filter("y_pred_log IS NULL OR isnan(y_pred_log)").isEmpty()
    assert run.predictions.count() == run.predictions.select("bid_data_id", "dealer_id").distinct().count()
