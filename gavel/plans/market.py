"""Market-wide work on sales: a price index free of what happens to be on sale, comparable sales, and holdings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import is_museum_id, round_even, text_date
from gavel.operators.normalize import materialize
from gavel.operators.ranking import global_positions, next_in_chain
from gavel.plans.lots import price_targets
from gavel.plans.marts import artwork_features


def fit_index(pairs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """(year, pairs, index) from (earlier year, later year, number, sum of log price ratios), by least squares.

    The index is 100 in the earliest year, and null in years that no chain of pairs links to it.
    """
    years = sorted({y for s, t, _, _ in pairs for y in (s, t)})
    linked, grown = set(years[:1]), True
    while grown:
        more = {y for s, t, _, _ in pairs if s in linked or t in linked for y in (s, t)}
        grown, linked = not more <= linked, linked | more
    place = {y: i for i, y in enumerate(sorted(linked))}
    normal, right = np.zeros((len(place), len(place))), np.zeros(len(place))
    for s, t, n, total in pairs:
        if s in linked:
            a, b = place[s], place[t]
            normal[[a, b, a, b], [a, b, b, a]] += [n, n, -n, -n]
            right[[a, b]] += [-total, total]
    level = np.r_[0.0, np.linalg.solve(normal[1:, 1:], right[1:])] if place else []
    return [(y, sum(n for s, t, n, _ in pairs if y in (s, t)), 100 * float(np.exp(level[place[y]])) if y in place else None) for y in years]


def repeat_sales_index(t: Mapping[str, DataFrame]) -> DataFrame:
    """Yearly price index from artworks sold in more than one year.

    Each two consecutive sales of a work say how prices moved between their years. Only the
    sums for each pair of years leave the cluster.
    """
    sales = price_targets(t).where("sale_date is not null").withColumn("sold", F.struct(F.year("sale_date").alias("year"), F.log("final_price").alias("y")))
    chained = next_in_chain(sales, ["artwork_id"], ["sale_date", "auction_id", "bid_data_id"], "sold", "later")
    pairs = (chained.where("later.year > sold.year").groupBy(F.col("sold.year").alias("s"), F.col("later.year").alias("t"))
             .agg(F.count("*").alias("n"), F.sum(F.col("later.y") - F.col("sold.y")).alias("r")).collect())
    return chained.sparkSession.createDataFrame(fit_index([tuple(p) for p in pairs]), "year long, pairs long, price_index double")


#: Sizes are compared in steps of this much of ln(1 + area), and so many steps with sales are looked at on either side.
STEP, AROUND = 1e-6, 8


def comparable_sales(t: Mapping[str, DataFrame], most: int = 5) -> DataFrame:
    """For each artwork the ``most`` sales closest in size, of other works by the same artist in the same medium.

    Sales are sorted by artist, medium and size. An artwork looks only at its neighbours in
    that order, so works are never paired with all others of their artist, and one with very many
    is spread over all tasks. Equal gaps go to the latest sale.
    """
    size = F.log1p("area")
    works = (t["artworks"].select("artwork_id", "artist_id").join(artwork_features(t).select("artwork_id", "area", "medium_clean"), "artwork_id")
             .dropna(subset=["artist_id", "medium_clean", "area"]).select("artwork_id", "artist_id", "medium_clean", size.alias("size")))
    works = materialize(works.withColumn("step", F.floor(F.col("size") / STEP)))
    group = ["artist_id", "medium_clean"]
    sold = (price_targets(t).where("sale_date is not null").select("bid_data_id", F.col("artwork_id"), "sale_date", "final_price")
            .join(works, "artwork_id"))
    # Of sales of one size only the latest can be chosen: a few of each work, and twice as many in all, as a work's own don't count.
    latest = [F.desc("sale_date"), "bid_data_id"]
    for keys, few in (([*group, "size", "artwork_id"], most), ([*group, "size"], 2 * most)):
        sold = sold.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*latest))).where(F.col("_n") <= few).drop("_n")
    at_step = sold.groupBy(*group, "step").agg(F.collect_list(F.struct("size", "sale_date", "bid_data_id", "artwork_id", "final_price")).alias("sales"))
    steps = works.select(*group, "step").distinct().join(at_step, [*group, "step"], "left").withColumn("filled", F.col("sales").isNotNull().cast("int"))
    placed = materialize(global_positions(steps, [*group, "step"], "place", weight="filled"))
    asked = placed.select(*group, "step", F.explode(F.sequence(F.col("place") - AROUND, F.col("place") + AROUND)).alias("place"))
    near = (asked.join(placed.where("filled = 1").select(*group, "place", "sales"), [*group, "place"])
            .groupBy(*group, "step").agg(F.flatten(F.collect_list("sales")).alias("near")))
    others = F.filter("near", lambda s: s["artwork_id"] != F.col("artwork_id"))
    gaps = F.transform(others, lambda s: F.struct(
        round_even(F.abs(F.col("size") - s["size"]), 6).alias("size_gap"), (-F.unix_date(s["sale_date"])).alias("_newest"), s["bid_data_id"].alias("bid_data_id"),
        s["artwork_id"].alias("sold_artwork_id"), s["sale_date"].alias("sale_date"), s["final_price"].alias("final_price")))
    found = works.join(near, [*group, "step"]).select("artwork_id", F.posexplode(F.slice(F.array_sort(gaps), 1, most)).alias("rank", "s"))
    return found.select("artwork_id", (F.col("rank") + 1).cast("long").alias("rank"), "s.bid_data_id", "s.sold_artwork_id", "s.sale_date",
                        "s.final_price", "s.size_gap")


def owner_portfolio_values(t: Mapping[str, DataFrame], day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What each museum and collector holds on a day: works, market and insured value, and underinsured works.

    A work belongs to the owner of its latest spell if that is still open. Letter case of owner ids doesn't matter.
    """
    spells = t["ownership"].select("artwork_id", F.upper("collector_museum_id").alias("owner_id"), text_date("ownership_end").alias("until"),
                                   F.struct(text_date("ownership_start"), "ownership_id").alias("order"))
    last = spells.groupBy("artwork_id").agg(F.max_by(F.struct("owner_id", "until"), "order").alias("last")).select("artwork_id", "last.*")
    held = last.where(F.col("owner_id").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.lit(day))))
    j = (held.join(t["artworks"].select("artwork_id", "insurance_value"), "artwork_id", "left")
         .join(t["valuations"].select("artwork_id", "ensemble_value", "lower"), "artwork_id", "left"))
    return j.groupBy("owner_id").agg(
        F.when(is_museum_id("owner_id"), "museum").otherwise("collector").alias("owner_type"), F.count("*").alias("works"),
        F.count("ensemble_value").alias("valued_works"), F.coalesce(F.sum("ensemble_value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum("insurance_value"), F.lit(0.0)).alias("insured_value"),
        F.count_if(F.col("insurance_value") < F.col("lower")).alias("underinsured_works"))
