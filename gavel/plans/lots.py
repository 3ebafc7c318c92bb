"""The lot table: one row per bid record of a known auction, with its sale date.

Bid records and auctions each carry a few exact copies; rows sharing an id are
copies, so one row per id is kept before the join. The copies collapse in the
map-side half of the aggregate, so a heavily copied id cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import quarter_end, text_date
from gavel.sources.tables import TableSet, shared
from gavel.operators.quantiles import grouped_median


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id; valid where rows sharing an id are exact copies."""
    return df.dropDuplicates([key])


def auctions_clean(t: Mapping[str, DataFrame]) -> DataFrame:
    a = one_per_id(t["auctions"], "auction_id")
    return a.select("auction_id", "auction_house_id", "artwork_id", "artist_id",
                    text_date("date_of_auction").alias("sale_date"),
                    F.col("recorded_at").alias("auction_recorded_at"))


def bids_clean(t: Mapping[str, DataFrame]) -> DataFrame:
    return one_per_id(t["bid_data"], "bid_data_id")


def lot_table(t: Mapping[str, DataFrame]) -> DataFrame:
    """Bid records inner-joined to their auctions, one row per bid record id (built once per job)."""
    def build() -> DataFrame:
        bids = bids_clean(t).select("bid_data_id", "auction_id", "number_of_bids", "reserve_price",
                                    "final_price", "recorded_at")
        return bids.join(auctions_clean(t), "auction_id", "inner")
    return shared(t, "lots", build)


def with_outcomes(lots: DataFrame) -> DataFrame:
    """Adds has_reserve, sold and premium.

    has_reserve: reserve_price > 0 (null is false). sold: no reserve, or a final
    price at or above the reserve. premium: (final - reserve) / reserve for a
    reserved lot with a final price.
    """
    has_reserve = F.coalesce(F.col("reserve_price") > 0, F.lit(False))
    sold = ~has_reserve | F.coalesce(F.col("final_price") >= F.col("reserve_price"), F.lit(False))
    premium = F.when(has_reserve & F.col("final_price").isNotNull(),
                     (F.col("final_price") - F.col("reserve_price")) / F.col("reserve_price"))
    return lots.withColumns({"has_reserve": has_reserve, "sold": sold, "premium": premium})


def lot_outcomes(t: Mapping[str, DataFrame]) -> DataFrame:
    return with_outcomes(lot_table(t)).select("bid_data_id", "auction_id", "auction_house_id",
                                              "has_reserve", "sold", "premium")


def priced_sales(t: Mapping[str, DataFrame]) -> DataFrame:
    """Priced lots (final_price > 0) of artworks with a known artist, with all lot columns.

    The artist comes from the artwork. A lot with two bid records gives two rows.
    """
    works = (t["artworks"].filter(F.col("artist_id").isNotNull())
             .select("artwork_id", F.col("artist_id").alias("work_artist_id")))
    lots = lot_table(t).filter(F.col("final_price") > 0)
    return (lots.join(works, "artwork_id", "inner").drop("artist_id")
            .withColumnRenamed("work_artist_id", "artist_id"))


def price_targets(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sale price targets: one row per priced lot of an artwork with a known artist."""
    return priced_sales(t).select("bid_data_id", "auction_id", "artwork_id", "artist_id",
                                  "sale_date", "final_price")


def first_sale_per_artwork(t: Mapping[str, DataFrame]) -> DataFrame:
    """Earliest dated, priced lot of each artwork (ties by auction id, then bid id)."""
    cand = lot_table(t).filter(F.col("artwork_id").isNotNull() & F.col("sale_date").isNotNull() & (F.col("final_price") > 0))
    order = F.struct("sale_date", "auction_id", "bid_data_id", "final_price")
    first = cand.groupBy("artwork_id").agg(F.min(order).alias("f"))
    return first.select("artwork_id", F.col("f.auction_id").alias("auction_id"),
                        F.col("f.bid_data_id").alias("bid_data_id"),
                        F.col("f.sale_date").alias("sale_date"),
                        F.col("f.final_price").alias("final_price"),
                        F.log1p(F.col("f.final_price")).alias("y_true"))


def quarterly_house_prices(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per house and observed sale quarter: lots, median and total hammer price."""
    lots = lot_table(t).filter(F.col("auction_house_id").isNotNull() & F.col("sale_date").isNotNull())
    keyed = lots.withColumn("quarter_end", quarter_end("sale_date"))
    keys = ["auction_house_id", "quarter_end"]
    agg = keyed.groupBy(*keys).agg(F.count("*").alias("lots"),
                                   F.coalesce(F.sum("final_price"), F.lit(0.0)).alias("total_price"))
    med = grouped_median(keyed, keys, "final_price", "median_price")
    return agg.join(med, keys, "left").select(*keys, "lots", "median_price", "total_price")


def backfill_bid_counts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Fill a missing number_of_bids with the number of individual bids kept for the bid record.

    ``bids_source`` tells where a count comes from: recorded, counted, or missing if no bid was kept.
    """
    bids = bids_clean(t)
    counts = one_per_id(t["bidders"], "bid_id").groupBy("bid_data_id").agg(F.count("*").alias("_n"))
    return bids.join(counts, "bid_data_id", "left").select(
        "bid_data_id", "auction_id", "number_of_bids",
        F.coalesce("number_of_bids", "_n").alias("number_of_bids_filled"),
        F.when(F.col("number_of_bids").isNotNull(), F.lit("recorded"))
         .when(F.col("_n").isNotNull(), F.lit("counted")).otherwise(F.lit("missing"))
         .alias("bids_source"))


def with_counted_bids(t: TableSet) -> TableSet:
    """The tables with missing bid counts filled from individual bids."""
    filled = backfill_bid_counts(t).select("bid_data_id", F.col("number_of_bids_filled").alias("number_of_bids"))
    return t.replaced(bid_data=bids_clean(t).drop("number_of_bids").join(filled, "bid_data_id"))
