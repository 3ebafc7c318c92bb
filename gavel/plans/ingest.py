"""Ingest of raw auction and bid records into one clean, published lot table.

Inputs are read against declared schemas: a file lacking a required column
fails at once, naming the table and the columns. Rows repeated under one id are
kept once. Bid records whose auction is null or unknown are not dropped
silently but written to a quarantine table with the reason.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions import text_date
from gavel.sources.arrays import read_record_array
from gavel.sources.records import read_records
from gavel.sources.tables import SCHEMAS, conform

LOT_COLUMNS = ["bid_data_id", "auction_id", "auction_house_id", "artwork_id", "artist_id", "sale_date",
               "number_of_bids", "reserve_price", "final_price", "recorded_at"]


def read_checked(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table as Parquet, JSON Lines (``json``) or a JSON array file (``json_array``).

    Fails on missing columns, and on values that are not of the declared type.
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), table)
    found = spark.read.option("multiLine", fmt == "json_array").json(path).columns
    missing = [c for c in SCHEMAS[table].names if c not in found]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns: {', '.join(missing)}")
    return read_records(spark, path, SCHEMAS[table], fmt)


def ingest_lots(spark: SparkSession, auctions_path: str, bids_path: str, out_dir: str,
                fmt: str = "parquet") -> DataFrame:
    """Write the lot table and the quarantine under ``out_dir``; returns the lot table as written."""
    auctions = read_checked(spark, "auctions", auctions_path, fmt).dropDuplicates(["auction_id"])
    bids = read_checked(spark, "bid_data", bids_path, fmt).dropDuplicates(["bid_data_id"])
    keys = auctions.select(F.col("auction_id").alias("_known"))
    tagged = bids.join(keys, bids["auction_id"] == keys["_known"], "left")
    reason = (F.when(F.col("auction_id").isNull(), F.lit("null auction_id"))
              .when(F.col("_known").isNull(), F.lit("unknown auction_id")))
    tagged = tagged.withColumn("reason", reason).drop("_known")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    lots = good.join(auctions.select("auction_id", "auction_house_id", "artwork_id", "artist_id",
                                     text_date("date_of_auction").alias("sale_date")), "auction_id", "inner")
    path = os.path.join(out_dir, "lots")
    lots.select(*LOT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: Date columns that records deliver as text.
DATES = {"auctions": ["date_of_auction"], "loans": ["loan_date"], "ownership": ["ownership_start", "ownership_end"], "provenance": ["date"]}


def import_records(spark: SparkSession, table: str, files: str, path: str) -> tuple[str, int, int, int]:
    """Land one table of JSON record files as Parquet at ``path``: its name, records read, rows landed, and dates lost.

    Equal rows land once. Dates become dates, or null where the text holds none; all else stays as it is. Fails on a
    malformed file, and on a column that no record has, naming it.
    """
    records, schema, dates = read_record_array(spark, files), SCHEMAS[table], DATES.get(table, [])
    keys = F.json_object_keys("record")
    seen = records.agg(F.count("*").alias("_read"), *[F.max(F.array_contains(keys, c)).alias(c) for c in schema.names]).first()
    missing = [c for c in schema.names if not seen[c]] if seen["_read"] else []
    if missing:
        raise ValueError(f"table {table!r} lacks required columns: {', '.join(missing)}")
    rows = records.select(F.from_json("record", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*").distinct()
    lost = sum((F.when(F.col(c).isNotNull() & text_date(c).isNull(), 1).otherwise(0) for c in dates), F.lit(0))
    rows.select(*[text_date(c).alias(c) if c in dates else F.col(c) for c in schema.names], lost.alias("_lost")).write.parquet(path + "-checked")
    checked = spark.read.parquet(path + "-checked")
    checked.drop("_lost").write.parquet(path)
    landed = checked.agg(F.count("*").alias("n"), F.coalesce(F.sum("_lost"), F.lit(0)).alias("lost")).first()
    return table, seen["_read"], landed["n"], landed["lost"]


RAW_TABLES = ["houses", "galleries", "museums", "artists", "artworks", "auctions", "bid_data", "bidders", "dealers", "earnings", "loans", "ownership",
              "provenance"]


def import_record_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land all raw tables from ``folder``, which has a folder of JSON array files for each; one report row per table."""
    with ThreadPoolExecutor(4) as pool:
        report = list(pool.map(lambda table: import_records(spark, table, os.path.join(folder, table), os.path.join(out_dir, table)), RAW_TABLES))
    return spark.createDataFrame(report, "table_name string, rows_read long, rows_landed long, bad_dates long")
