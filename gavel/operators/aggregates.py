"""Keyed aggregate expressions used across the scores.

All of them are ordinary Spark aggregates, so Spark computes partial results
before the shuffle and merges them after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import col


def coef_variation(c) -> Column:
    """Sample standard deviation / |mean|; null with under 2 values or a zero mean."""
    x = col(c).cast("double")
    return F.when(F.count(x) >= 2, F.try_divide(F.stddev_samp(x), F.abs(F.avg(x))))


def compound_growth(df: DataFrame, key: str, year: str, value: str,
                    first_year: int, last_year: int) -> DataFrame:
    """Compound annual growth per key over yearly totals of ``first_year``..``last_year``.

    (last / first) ** (1 / (last year - first year)) - 1, where first and last are
    the totals of the earliest and latest years with a total. Null with under two
    years or a first total of 0 or less. Returns key, years_n, growth.
    """
    yearly = (df.filter(F.col(year).between(first_year, last_year) & F.col(value).isNotNull())
                .groupBy(key, year).agg(F.sum(value).alias("_total")))
    first = F.min_by("_total", year)
    last = F.max_by("_total", year)
    gap = (F.max(year) - F.min(year)).cast("double")
    growth = F.when((F.count("*") >= 2) & (gap > 0) & (first > 0),
                    F.nanvl(F.pow(last / first, F.lit(1.0) / gap) - 1.0,
                            F.lit(None).cast("double")))
    return yearly.groupBy(key).agg(F.count("*").alias("years_n"), growth.alias("growth"))
