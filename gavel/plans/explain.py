"""Price estimates that are sums of what each trait of a sale contributes."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import clean_label, truthy_flag
from gavel.models.blocks import block_sums
from gavel.operators.normalize import materialize
from gavel.plans.lots import priced_sales
from gavel.plans.splits import temporal_split

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: An artist's, house's or medium's own sales weigh as much as this many sales at the level that the other traits suggest.
PRIOR = 2.0
SIDES = ["artwork_length", "artwork_width", "artwork_height"]


def _numbers() -> dict[str, dict[str, Column]]:
    """The numbers behind each numeric trait. A side that is missing or not positive has a level of its own."""
    size = {}
    for side in SIDES:
        known = (F.col(side) > 0) & (F.col(side) < float("inf"))
        size[side] = F.when(known, F.log1p(side)).otherwise(0.0)
        size[f"has_{side}"] = F.when(known, 1.0).otherwise(0.0)
    season = 2 * np.pi * F.dayofyear("sale_date") / 365.25
    date = {"years": F.datediff("sale_date", F.lit("2015-01-01").cast("date")) / 365.25, "sin": F.sin(season), "cos": F.cos(season)}
    return {"by_size": size, "by_signed": {"signed": F.col("signed_flag").cast("double")}, "by_date": date}


def _products(width: int):
    def part(_: int, rows: pd.DataFrame) -> np.ndarray:
        dense = np.zeros((len(rows), width))
        at = np.repeat(np.arange(len(rows)), rows["slots"].map(len))
        dense[at, np.concatenate(rows["slots"].to_numpy())] = np.concatenate(rows["amounts"].to_numpy())
        return dense.T @ dense
    return part


def price_explanations(t: Mapping[str, DataFrame], end_year: int = 2019) -> DataFrame:
    """Each dated sale's log price estimate, split into base, size, medium, signature, artist, house and date.

    One linear model is fitted to the sales up to ``end_year``, with an effect for every artist
    that shrinks towards 0 the fewer sales there are. Artists may be many, so their effects are
    eliminated from the equations by sums for each artist. What remains has one unknown for each number, medium
    and house, and only its sums of products reach the driver. Every term averages 0 over the
    training sales, and is 0 for an artist, house or medium without any.
    """
    works = t["artworks"].select("artwork_id", *SIDES, clean_label("medium").alias("medium"), truthy_flag("signed").alias("signed_flag"))
    numbers = _numbers()
    flat = {name: value for group in numbers.values() for name, value in group.items()}

    def level(name: str) -> Column:  # null is a level of its own
        return F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    sales = materialize(temporal_split(priced_sales(t), end_year, check=False).join(works, "artwork_id").select(
        "bid_data_id", "stage", "artist_id", level("medium").alias("medium"), level("auction_house_id").alias("house"),
        F.log1p("final_price").alias("y"), *[value.alias(name) for name, value in flat.items()]))
    train = sales.where("stage = 'train'")

    kinds = ["medium", "house"]
    found = sorted(tuple(r) for r in train.select(F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("level")) for k in kinds])).alias("l"))
                   .select("l.*").distinct().collect())
    first = 1 + len(flat)
    last = first + len(found)

    def with_levels(df: DataFrame, values: list, name: str, dtype: str) -> DataFrame:
        """Adds ``<kind>_<name>``: the value of the row's medium and house. There are few of both, so they are broadcast."""
        for kind in kinds:
            rows = [(lv, v) for (k, lv), v in zip(found, values, strict=True) if k == kind]
            df = df.join(F.broadcast(df.sparkSession.createDataFrame(rows, f"{kind} string, {kind}_{name} {dtype}")), kind, "left")
        return df

    placed = with_levels(train, list(range(first, last)), "slot", "int")
    one = F.lit(1.0)
    cells = placed.select("artist_id", F.array(*[F.lit(i) for i in range(first)], "medium_slot", "house_slot", F.lit(last)).alias("slots"),
                          F.array(one, *flat, one, one, "y").alias("amounts"))
    sums = (cells.select("artist_id", F.explode(F.arrays_zip("slots", "amounts")).alias("c")).groupBy("artist_id", "c.slots").agg(F.sum("c.amounts").alias("amount"))
            .groupBy("artist_id").agg(F.collect_list(F.struct("slots", "amount")).alias("c"), F.max(F.when(F.col("slots") == 0, F.col("amount"))).alias("n")))
    shrunk = sums.select(F.lit(1).alias("block"), "c.slots", F.transform("c.amount", lambda a: a / F.sqrt(F.col("n") + PRIOR)).alias("amounts"))
    both = block_sums(cells.select(F.lit(0).alias("block"), "slots", "amounts").unionByName(shrunk), _products(last + 1))
    if not both:
        raise ValueError(f"no sales up to {end_year} to learn from")
    whole, of_artists = (both[b].reshape(last + 1, last + 1) for b in (0, 1))
    n, means = whole[0, 0], whole[0] / whole[0, 0]
    # A trace of shrinkage keeps numbers that never vary from making the equations singular.
    ridge = np.r_[0.0, np.full(len(flat), 1e-6 * n), np.full(len(found), PRIOR)]
    left = whole - of_artists
    beta = np.linalg.solve(left[:last, :last] + np.diag(ridge), left[:last, last])

    effects = beta[first:].copy()
    for kind in kinds:
        own = np.array([k == kind for k, _ in found])
        effects[own] -= effects[own] @ means[first:last][own]
    weight = dict(zip(flat, zip(beta[1:first].tolist(), means[1:first].tolist(), strict=True), strict=True))
    terms = {term: sum(((F.col(name) - weight[name][1]) * weight[name][0] for name in group), F.lit(0.0)) for term, group in numbers.items()}
    explained = with_levels(sales, effects.tolist(), "effect", "double").select(
        "bid_data_id", "stage", "artist_id", "y", *[value.alias(term) for term, value in terms.items()],
        *[F.coalesce(f"{kind}_effect", F.lit(0.0)).alias(f"by_{kind}") for kind in kinds])

    # The level that artists' effects are measured from is that of the model, not the mean.
    level_of_rest = float(beta @ means[:last])
    rest = F.col("y") - level_of_rest - sum((F.col(c) for c in [*terms, "by_medium", "by_house"]), F.lit(0.0))
    artists = materialize(explained.where("stage = 'train'").groupBy("artist_id").agg(F.count("*").alias("n"), (F.sum(rest) / (F.count("*") + PRIOR)).alias("effect")))
    middle = artists.agg(F.sum(F.col("n") * F.col("effect")) / F.sum("n")).first()[0]
    parts = ["by_size", "by_medium", "by_signed", "by_artist", "by_house", "by_date"]
    return (explained.join(artists.select("artist_id", (F.col("effect") - middle).alias("by_artist")), "artist_id", "left")
            .withColumns({"by_artist": F.coalesce("by_artist", F.lit(0.0)), "base": F.lit(level_of_rest + middle)})
            .select("bid_data_id", "stage", "base", *parts, sum((F.col(p) for p in parts), F.col("base")).alias("y_pred_log")))
