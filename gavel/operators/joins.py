"""Join helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_key(df: DataFrame, mapping: DataFrame | None, key: str, via: str) -> DataFrame:
    """Add ``key`` by looking it up through ``via`` in ``mapping`` when the rows lack it.

    Rows that already carry the column are returned as they are; without the
    column and without a mapping the call fails, naming both columns.
    """
    if key in df.columns:
        return df
    if mapping is None:
        raise ValueError(f"rows lack {key!r} and no mapping from {via!r} was given")
    lookup = mapping.select(via, key).dropDuplicates([via])
    return df.join(lookup, via, "left")


def known_keys_only(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key exists in the dimension (a semi join; orphans are dropped)."""
    keys = dim.select(F.col(dim_key or key).alias(key))
    return fact.join(keys, key, "left_semi")
