"""Small helpers that several operators share."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import checkpoint_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so later steps survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class _WithItsClass:
    """Pickles as the object it holds together with that object's class."""

    def __init__(self, held: Any):
        self.held = held

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.held),)


def broadcast_object(spark: SparkSession, held: Any) -> Broadcast:
    """Broadcast an object of a class of this package to executors that may have no copy of the package."""
    return spark.sparkContext.broadcast(_WithItsClass(held))


def broadcast_if_few(df: DataFrame, rows: int) -> DataFrame:
    """Mark ``df`` for broadcasting only if it has at most ``rows`` rows; otherwise the join shuffles.

    Meant for sides whose rows have a small fixed width, so the count bounds the size.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
