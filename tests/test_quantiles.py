import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel.operators import quantiles
from gavel.operators.quantiles import column_quantiles, columns_quantiles, grouped_quantiles
from gavel.operators.ranking import next_in_chain


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot group with many values, ties and nulls; several small groups; a null key.
    for i in range(400):
        rows.append(("hot", float(rng.randint(0, 50)) if i % 13 else None))
    for g in range(6):
        for i in range(g + 1):
            rows.append((f"g{g}", float(rng.random() * 100)))
    rows.append(("nan", float("nan")))
    rows.append(("nan", 3.0))
    rows.append((None, 5.0))
    return rows


@pytest.mark.parametrize("hot_rows", [1_000_000, 10])
def test_grouped_quantiles_match_numpy(spark, hot_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double")
    ps = [0.01, 0.5, 0.99]
    got = {r["k"]: [r[f"q{i}"] for i in range(3)]
           for r in grouped_quantiles(df, ["k"], "v", ps, hot_rows=hot_rows).collect()}
    groups = {}
    for k, v in rows:
        if k is not None and v is not None and not math.isnan(v):
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        want = np.quantile(np.array(vals), ps, method="linear")
        assert np.allclose(got[k], want), (k, got[k], want)


@pytest.mark.parametrize("hot_rows", [1_000_000, 3])
def test_column_quantiles(spark, hot_rows):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    lo, hi = column_quantiles(df, "v", [0.01, 0.99], hot_rows=hot_rows)
    assert lo == pytest.approx(1.03) and hi == pytest.approx(9.79)
    empty = spark.createDataFrame([(None,)], "v double")
    assert column_quantiles(empty, "v", [0.5], hot_rows=hot_rows) == [None]


def test_next_in_chain_matches_lead(spark):
    rows = [("a", 1, "x1"), ("a", 3, "x2"), ("a", None, "x3"), ("b", 2, "y1"), ("c", 5, "z1"), ("c", 5, "z2")]
    df = spark.createDataFrame(rows, "k string, s int, id string")
    from pyspark.sql import functions as F
    out = next_in_chain(df, ["k"], [F.col("s").asc_nulls_last(), F.col("id")], "s", "nxt")
    got = {r["id"]: r["nxt"] for r in out.collect()}
    assert got == {"x1": 3, "x2": None, "x3": None, "y1": None, "z1": 5, "z2": None}


def test_a_value_most_rows_share_is_counted_not_moved(spark):
    rows = spark.range(20_000).select((F.col("id") % 2).alias("k"), F.when(F.col("id") % 10 < 9, 7.0).otherwise(F.col("id") * 1.0).alias("v"))
    want = rows.groupBy("k").agg(F.percentile("v", F.array(F.lit(0.5), F.lit(0.95))).alias("q"))
    got = {r["k"]: [r["q0"], r["q1"]] for r in grouped_quantiles(rows, ["k"], "v", [0.5, 0.95], hot_rows=50).collect()}
    assert got == {r["k"]: r["q"] for r in want.collect()}


def test_many_columns_are_narrowed_down_without_a_sort_for_each(spark, monkeypatch):
    pick = np.random.default_rng(3)
    columns = {"even": pick.random(5000), "flag": (pick.random(5000) < 0.5) * 1.0, "steps": pick.integers(0, 40, 5000) * 0.1,
               "gaps": np.where(pick.random(5000) < 0.4, np.nan, pick.normal(size=5000)), "none": np.full(5000, np.nan)}
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    ps = [0.0, 0.01, 0.5, 0.99, 1.0]
    monkeypatch.setattr(quantiles, "ACCURACY", 500)
    monkeypatch.setattr(quantiles, "global_positions", lambda *_, **__: pytest.fail("sorted a column"))
    got = columns_quantiles(rows, list(columns), ps, hot_rows=10)
    assert got.pop() == [None] * len(ps)
    assert np.allclose(got, [np.nanquantile(x, ps) for c, x in columns.items() if c != "none"], atol=1e-12)
