"""Global positions and chain successors without a single-partition window.

A global ``row_number`` would move every row into one task. Instead the rows
are range-partitioned on the ordering (Spark samples the bounds), sorted within
each partition and checkpointed to the shared folder; each partition's row
count gives its offset (one small row per partition), and a row's position is
its partition offset plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list, name: str = "position",
                     partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Adds ``name``: 0-based position of each row in the total order ``order``.

    With ``weight``, each row stands for that many, and its position is that of the first.

    ``order`` must be a total order (end it with a unique key) so that the
    result does not depend on partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    indexed = ranged.withColumns({
        "_pid": F.spark_partition_id(),
        "_local": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)),
    })
    if weight:  # running totals within each of the sorted ranges
        before = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        indexed = indexed.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    # One total per partition: bounded by the partition count, never by the rows.
    size = F.sum(weight) if weight else F.count("*")
    counts = sorted((r["_pid"], r["_total"]) for r in indexed.groupBy("_pid").agg(size.alias("_total")).collect())
    running, rows = 0, []
    for pid, cnt in counts:
        rows.append((pid, running))
        running += cnt
    offsets = spark.createDataFrame(rows, "_pid int, _off long")
    out = indexed.join(F.broadcast(offsets), "_pid", "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")


def seeded_hash(key, seed: int) -> Column:
    """A stable pseudo-random order key: md5 of "<seed>:<key>"."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def hash_positions(df: DataFrame, key: str, seed: int, name: str = "position") -> DataFrame:
    """Positions of distinct keys in seeded pseudo-random order (a function of seed and key)."""
    keyed = df.withColumn("_h", seeded_hash(key, seed))
    return global_positions(keyed, ["_h", key], name).drop("_h")


def next_in_chain(df: DataFrame, keys: list[str], order: list, value: str, name: str) -> DataFrame:
    """Adds ``name``: ``value`` of the next row of the same group in ``order`` (null for the last).

    The same result as ``lead`` over a window partitioned by ``keys``, but the
    rows are ranked by a distributed sort and each row meets its successor in an
    equi-join on the position, which is unique. A group holding a large share of
    the rows is spread over many tasks instead of one. ``order`` must end with a
    unique column.
    """
    ranked = global_positions(df, [*keys, *order], "_pos")
    succ = ranked.select((F.col("_pos") - 1).alias("_pos"), F.col(value).alias("_succ"),
                         *[F.col(k).alias(f"_succ_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_succ_{k}"))
    out = ranked.join(succ, "_pos", "left")
    return out.withColumn(name, F.when(same, F.col("_succ"))).drop(
        "_pos", "_succ", *[f"_succ_{k}" for k in keys])
