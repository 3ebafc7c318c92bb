"""Structured Streaming jobs over arriving auction and bid records.

Both jobs read Parquet files as they land in a folder, keep their progress and
state in a checkpoint folder, and can be stopped and restarted at any point
without losing or repeating rows.

* ``dedup_bid_records``: passes each bid record once, however late it arrives.
  Copies of a record are exact, so they share ``recorded_at``. The sink is
  partitioned by capture month, and each micro-batch looks for its records only in
  its own months there. A replayed batch rewrites its own folder.
* ``house_quarter_stats``: keeps the distinct records of both streams in a table by
  capture month. Each micro-batch joins its new auctions and bid records to each other
  and to earlier ones, adds the totals per (house, quarter) to the previous result and
  writes the new result as a version named by the batch id. A replayed batch rewrites
  its own version, so a restart never counts a batch twice. Records may arrive in any
  order; the two of a lot are captured within ``late_days`` of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions import quarter_end, text_date
from gavel.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, table: str, source: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of one table's Parquet files, read with its declared schema."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _latest_version(spark: SparkSession, folder: str, before: int) -> str | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name[6:])
            if b < before and (best is None or b > best):
                best = b
    return None if best is None else os.path.join(folder, f"batch={best:09d}")


def dedup_bid_records(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Run the de-duplicating ingest until the source is drained; returns the sink table."""
    schema = SCHEMAS["bid_data"]
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("month", T.DateType())])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["bid_data_id", "recorded_at"]).withColumn("month", F.trunc("recorded_at", "month"))
        if _latest_version(spark, sink, batch_id) is not None:
            months = [r["month"] for r in new.select("month").distinct().collect()]
            kept = (spark.read.schema(stored).parquet(sink).where(F.col("batch") < batch_id)
                    .where(F.col("month").isin([m for m in months if m]) | F.col("month").isNull())
                    .select(F.col("bid_data_id").alias("_id"), F.col("recorded_at").alias("_at")))
            same = F.col("bid_data_id").eqNullSafe(F.col("_id")) & F.col("recorded_at").eqNullSafe(F.col("_at"))
            new = new.join(kept, same, "left_anti")
        new.write.mode("overwrite").partitionBy("month").parquet(os.path.join(sink, f"batch={batch_id:09d}"))

    query = (read_stream(spark, "bid_data", source, files_per_batch).writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if _latest_version(spark, sink, 1 << 62) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(stored).parquet(sink).select(*schema.names)


RESULT_SCHEMA = "auction_house_id string, quarter_end date, lots long, total_price double"
SEEN_SCHEMA = ("id string, auction_id string, auction_house_id string, sale_date date, final_price double, "
               "recorded_at timestamp_ntz, batch long, kind string, month date")


def _lots(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """House, quarter and price of each bid record among ``bids`` whose auction is among ``auctions``."""
    dated = auctions.where("kind = 'auction' AND auction_house_id IS NOT NULL AND sale_date IS NOT NULL")
    return (dated.select("auction_id", "auction_house_id", quarter_end("sale_date").alias("quarter_end"))
            .join(bids.where("kind = 'bid'").select("auction_id", "final_price"), "auction_id"))


def house_quarter_stats(spark: SparkSession, auctions_source: str, bids_source: str, out: str,
                        checkpoint: str, late_days: int = 400, files_per_batch: int = 1) -> DataFrame:
    """Run the streaming lot statistics until both sources are drained; returns the latest result."""
    at = F.trunc("recorded_at", "month").alias("month")
    auctions = read_stream(spark, "auctions", auctions_source, files_per_batch).select(
        F.lit("auction").alias("kind"), F.col("auction_id").alias("id"), "auction_id", "auction_house_id",
        text_date("date_of_auction").alias("sale_date"), F.lit(None).cast("double").alias("final_price"), "recorded_at", at)
    bids = read_stream(spark, "bid_data", bids_source, files_per_batch).select(
        F.lit("bid").alias("kind"), F.col("bid_data_id").alias("id"), "auction_id",
        F.lit(None).cast("string").alias("auction_house_id"), F.lit(None).cast("date").alias("sale_date"),
        "final_price", "recorded_at", at)
    seen = os.path.join(out, "seen")
    results = os.path.join(out, "results")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["kind", "id", "recorded_at"])
        first, last = new.agg(F.min("month"), F.max("month")).first()
        earlier = None
        if _latest_version(spark, seen, batch_id) is not None:
            # Only months that can hold copies of the new records or the other half of their lots are read.
            near = F.col("month").between(F.date_sub(F.lit(first), late_days + 31), F.date_add(F.lit(last), late_days + 31))
            earlier = (spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col("batch") < batch_id)
                       .where(near | F.col("month").isNull()).drop("batch"))
            known = earlier.select(F.col("kind").alias("_kind"), F.col("id").alias("_id"), F.col("recorded_at").alias("_at"))
            same = ((F.col("kind") == F.col("_kind")) & F.col("id").eqNullSafe(F.col("_id"))
                    & F.col("recorded_at").eqNullSafe(F.col("_at")))
            new = new.join(known, same, "left_anti")
        path = os.path.join(seen, f"batch={batch_id:09d}")
        new.write.mode("overwrite").partitionBy("kind", "month").parquet(path)
        new = spark.read.schema(SEEN_SCHEMA).parquet(path).drop("batch")
        lots = _lots(new, new)
        if earlier is not None:
            lots = lots.unionByName(_lots(new, earlier)).unionByName(_lots(earlier, new))
        delta = lots.groupBy("auction_house_id", "quarter_end").agg(
            F.count("*").alias("lots"), F.coalesce(F.sum("final_price"), F.lit(0.0)).alias("total_price"))
        prev = _latest_version(spark, results, batch_id)
        merged = delta
        if prev is not None:
            merged = (spark.read.schema(RESULT_SCHEMA).parquet(prev).unionByName(delta)
                      .groupBy("auction_house_id", "quarter_end")
                      .agg(F.sum("lots").alias("lots"), F.sum("total_price").alias("total_price")))
        merged.coalesce(1).write.mode("overwrite").parquet(os.path.join(results, f"batch={batch_id:09d}"))

    query = (auctions.unionByName(bids).writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = _latest_version(spark, results, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(latest)
