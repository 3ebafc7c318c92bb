"""Whole-column normalisation.

The bounds of a column are one small aggregate over the rows being scaled
(one row of statistics), read once and applied to every row as literals. The
rows themselves are usually entity-level aggregates; callers materialise them
(``materialize``) so the bounds and the scaled output read the same stored
rows instead of recomputing the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import clip, col
from gavel.operators.quantiles import columns_quantiles
from gavel.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and continue from the stored copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _num(v):
    return None if v is None or v != v else float(v)


def scale_to_unit(x: Column, lo, hi, degenerate: str = "equal") -> Column:
    """(x - lo) / (hi - lo) with literal bounds; 0 in every row when the range is empty or unknown."""
    lo, hi = _num(lo), _num(hi)
    if lo is None or hi is None or (hi == lo if degenerate == "equal" else hi <= lo):
        return F.lit(0.0)
    return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)


def minmax_many(df: DataFrame, cols: list) -> dict:
    """Plain min-max scaling of several columns over the rows of ``df``.

    Null stays null; a constant or all-null column gives 0 in every row.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: scale_to_unit(col(c), row[f"lo{i}"], row[f"hi{i}"], "equal") for i, c in enumerate(cols)}


def minmax(df: DataFrame, c) -> Column:
    return minmax_many(df, [c])[c]


def quantile_bounds_many(df: DataFrame, cols: list, lower: float = 0.01, upper: float = 0.99,
                         hot_rows: int | None = None) -> list[tuple]:
    """Exact interpolated lower and upper quantiles of several columns.

    When the rows are few enough for one task (``hot_rows``) all columns share
    one aggregate; otherwise each column's quantiles come from a distributed sort.
    """
    return [tuple(q) for q in columns_quantiles(df, [col(c) for c in cols], [lower, upper], hot_rows)]


def robust_minmax_many(df: DataFrame, cols: list, lower: float = 0.01, upper: float = 0.99) -> dict:
    """Winsorised min-max of several columns: clip to the 1% / 99% quantiles, scale to [0, 1].

    After clipping, a column's minimum and maximum are the two quantiles. Null
    stays null; 0 in every row when the upper bound is not above the lower one
    or the column has no value.
    """
    bounds = quantile_bounds_many(df, cols, lower, upper)
    out = {}
    for c, (lo, hi) in zip(cols, bounds):
        lo, hi = _num(lo), _num(hi)
        x = col(c).cast("double")
        if lo is None or hi is None or hi <= lo:
            out[c] = F.lit(0.0)
        else:
            out[c] = scale_to_unit(clip(x, F.lit(lo), F.lit(hi)), lo, hi, "le")
    return out


def robust_minmax(df: DataFrame, c) -> Column:
    return robust_minmax_many(df, [c])[c]


def winsorize(df: DataFrame, c, lower: float = 0.01, upper: float = 0.99) -> Column:
    """Clip a column to its interpolated quantiles; null stays null."""
    (lo, hi), = quantile_bounds_many(df, [c], lower, upper)
    x = col(c).cast("double")
    if _num(lo) is None:
        return x
    return clip(x, F.lit(float(lo)), F.lit(float(hi)))


def stability_score(df: DataFrame, cv, fill_missing: bool = True) -> Column:
    """100 * (1 - robust_minmax(cv)) over the rows of ``df``: higher means steadier.

    With ``fill_missing`` a null CV first takes the largest CV of the column, or
    1.0 when that is 0 or absent, so an all-null column scores 100 everywhere.
    Without it, null CVs stay null.
    """
    x = col(cv).cast("double")
    if fill_missing:
        top = _num(df.agg(F.max(x).alias("m")).first()["m"])
        x = F.coalesce(x, F.lit(1.0 if top is None or top == 0 else top))
    (lo, hi), = quantile_bounds_many(df.select(x.alias("_cv")), ["_cv"])
    lo, hi = _num(lo), _num(hi)
    if lo is None or hi is None or hi <= lo:
        return F.when(x.isNotNull(), F.lit(100.0))
    return F.lit(100.0) * (F.lit(1.0) - scale_to_unit(clip(x, F.lit(lo), F.lit(hi)), lo, hi, "le"))
