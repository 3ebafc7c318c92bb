"""Exact, linearly interpolated quantiles that never hold a hot group in one task.

Equal values are counted before anything else, so a value that most rows share is one
row from then on. What is left of a group is its different values:

* groups with at most ``hot_rows`` different values use the ``percentile`` aggregate,
  weighted by the counts;
* larger groups are range-partitioned on (group, value) across the cluster, where each
  value covers a stretch of positions, and only the one or two values at each wanted
  position are picked out. No task sees more than its own range of values.

Many columns of a large table are narrowed down together instead: approximate quantiles
bracket each wanted position, and a second pass counts the values below and within the brackets.

Quantile q at p of n sorted values x0..x(n-1): h = p * (n - 1),
q = x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.operators.ranking import global_positions
from gavel.session import checkpoint_dir

# Tasks run this module's functions; ship them by value so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most different values of a group that one task may merge in memory (read at call time).
HOT_ROWS = 1_000_000
# Most rows of which one task merges many columns at once.
WIDE_ROWS = 100_000
# Approximate quantiles are off by at most one in so many rows.
ACCURACY = 10_000


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _by_position(vals: DataFrame, keys: list[str], ps: Sequence[float], names: list[str]) -> DataFrame:
    """Quantiles of hot groups from the stretches of positions that their sorted values cover."""
    ranked = global_positions(vals, [*keys, "_v"], "_pos", weight="_n")
    stats = ranked.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.sum("_n").alias("_n"))
    wanted = []
    for i, p in enumerate(ps):
        h = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo, hi = F.floor(h).cast("long"), F.ceil(h).cast("long")
        frac = h - F.floor(h)
        for side, off in (("lo", lo), ("hi", hi)):
            wanted.append(stats.select(*keys, F.lit(i).alias("_i"), F.lit(side).alias("_side"),
                                       (F.col("_start") + off).alias("_pos"), frac.alias("_frac")))
    need = wanted[0]
    for w in wanted[1:]:
        need = need.unionByName(w)
    # Few groups can be hot, so the wanted positions are few and every task gets them all.
    have = ranked.select(*keys, "_v", F.col("_pos").alias("_from"), (F.col("_pos") + F.col("_n")).alias("_to"))
    inside = (F.col("_pos") >= F.col("_from")) & (F.col("_pos") < F.col("_to"))
    picked = have.join(F.broadcast(need.drop(*keys)), inside, "inner")
    per_p = picked.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"))
    q = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    per_p = per_p.select(*keys, "_i", q.alias("_q"))
    return per_p.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n)
                                      for i, n in enumerate(names)])


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value, ps: Sequence[float],
                      names: Sequence[str] | None = None, hot_rows: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``, nulls and NaN skipped.

    Returns one row per group with at least one value: the keys and one column per
    p (named by ``names``, default ``q0``, ``q1``...). Rows with a null key form no
    group. With no keys the result is one row over all values (or none if empty).
    """
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(ps))]
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    vals = df.select(*keys, v.alias("_v")).filter(_valid(F.col("_v")))
    for k in keys:
        vals = vals.filter(F.col(k).isNotNull())
    # Read twice below, so what they come from is computed once only.
    checkpoint_dir(df.sparkSession)
    vals = vals.groupBy(*keys, "_v").agg(F.count("*").alias("_n")).checkpoint()

    def merged(part: DataFrame) -> DataFrame:
        pct = F.percentile("_v", F.array(*[F.lit(float(p)) for p in ps]), F.col("_n"))
        out = part.groupBy(*keys).agg(pct.alias("_qs"))
        return out.select(*keys, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])

    counts = vals.groupBy(*keys).agg(F.count("*").alias("_n"))  # different values
    hot = counts.filter(F.col("_n") > hot_rows).select(*keys)
    # At most (rows / hot_rows) groups can be hot, so this list has a proven bound.
    hot_keys = hot.collect()
    if not hot_keys:
        return merged(vals)
    if not keys:
        return _by_position(vals, keys, ps, names)
    hot_df = df.sparkSession.createDataFrame(hot_keys, hot.schema)
    cold = vals.join(F.broadcast(hot_df), keys, "left_anti")
    heavy = vals.join(F.broadcast(hot_df), keys, "left_semi")
    return merged(cold).unionByName(_by_position(heavy, keys, ps, names))


def grouped_median(df: DataFrame, keys: Sequence[str], value, name: str = "median",
                   hot_rows: int | None = None) -> DataFrame:
    """Exact interpolated median of ``value`` per group; see ``grouped_quantiles``."""
    return grouped_quantiles(df, keys, value, [0.5], [name], hot_rows)


def column_quantiles(df: DataFrame, value, ps: Sequence[float], hot_rows: int | None = None) -> list:
    """Exact interpolated quantiles of one column over all rows, as Python floats (None if empty)."""
    row = grouped_quantiles(df, [], value, ps, hot_rows=hot_rows).first()
    if row is None:
        return [None] * len(ps)
    return [row[f"q{i}"] for i in range(len(ps))]


def few_rows(n: int) -> bool:
    """Whether one task can merge many columns of ``n`` rows."""
    return n <= min(HOT_ROWS, WIDE_ROWS)


def columns_quantiles(df: DataFrame, cols: Sequence, ps: Sequence[float],
                      hot_rows: int | None = None) -> list[list]:
    """Exact interpolated quantiles of several columns over all rows: one list of values per column.

    When the rows are few enough for one task, every column shares one
    aggregate; otherwise two passes narrow all columns down together.
    """
    n = df.count()
    xs = [F.nanvl((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(None).cast("double")) for c in cols]
    if not (few_rows(n) if hot_rows is None else n <= hot_rows):
        return _narrowed(df.select(*[x.alias(f"v{i}") for i, x in enumerate(xs)]), ps, hot_rows)
    arr = F.array(*[F.lit(float(p)) for p in ps])
    row = df.agg(*[F.percentile(x, arr).alias(f"q{i}") for i, x in enumerate(xs)]).first()
    return [list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(ps) for i in range(len(cols))]


def _narrowed(values: DataFrame, ps: Sequence[float], hot_rows: int | None) -> list[list]:
    """Quantiles of every column of ``values``, in which gaps are null."""
    edges = F.array(*[F.lit(min(max(p + side * 2 / ACCURACY, 0.0), 1.0)) for p in ps for side in (-1, 1)])
    found = values.agg(*[f(c).alias(f"{name}_{c}") for c in values.columns
                         for name, f in (("n", F.count), ("edges", lambda c: F.percentile_approx(c, edges, F.lit(ACCURACY))))]).first()
    brackets, wanted = [], []
    for c in values.columns:
        for i, p in enumerate(ps if found[f"n_{c}"] else []):
            h = p * (found[f"n_{c}"] - 1)
            wanted += [(len(brackets), math.floor(h)), (len(brackets), math.ceil(h))]
            brackets.append((c, i, h, *found[f"edges_{c}"][2 * i:2 * i + 2]))
    if not brackets:
        return [[None] * len(ps) for _ in values.columns]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            columns, seen = {c: b[c].to_numpy(dtype=float) for c in b.columns}, []
            for k, (c, _, _, low, high) in enumerate(brackets):
                x = columns[c]
                v, n = np.unique(x[(x >= low) & (x <= high)], return_counts=True)
                # All that lies below counts as one value.
                seen.append((np.full(len(v) + 1, k), np.append(v, -np.inf), np.append(n, (x < low).sum())))
            yield pd.DataFrame(dict(zip(("k", "v", "n"), map(np.concatenate, zip(*seen)))))
    counted = values.mapInPandas(count, "k int, v double, n long").groupBy("k", "v").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("to", F.sum("n").over(Window.partitionBy("k").orderBy("v")))
    need = values.sparkSession.createDataFrame(sorted(set(wanted)), "k int, pos long")
    inside = (F.col("pos") < F.col("to")) & (F.col("pos") >= F.col("to") - F.col("n"))
    at = {(r["k"], r["pos"]): r["v"] for r in ranked.join(F.broadcast(need), "k").where(inside).select("k", "pos", "v").collect()}
    out = {c: [None] * len(ps) for c in values.columns}
    for k, (c, i, h, _, _) in enumerate(brackets):
        low, high = (at.get((k, pos), -math.inf) for pos in (math.floor(h), math.ceil(h)))
        # A bracket that missed its position leaves the column to a full sort.
        out[c][i] = low + (h - math.floor(h)) * (high - low) if min(low, high) > -math.inf else column_quantiles(values, c, [ps[i]], hot_rows)[0]
    return list(out.values())
