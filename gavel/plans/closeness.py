"""How close artists stand to museums, by a random walk over artists and those who held their works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions import is_museum_id
from gavel.operators.normalize import materialize


#: Up to so many artists or holders, their values (an id and a few numbers) go to every task, and links stay where they are.
FEW = 500_000


def holder_links(t: Mapping[str, DataFrame]) -> DataFrame:
    """(artist_id, holder_id, weight): in how many works of an artist an owner or borrower had a hand."""
    held = (t["ownership"].select("artwork_id", F.upper("collector_museum_id").alias("holder_id"))
            .unionByName(t["loans"].select("artwork_id", F.upper("loaner_id").alias("holder_id"))).dropna().distinct())
    works = t["artworks"].select("artwork_id", "artist_id").dropna()
    return held.join(works, "artwork_id").groupBy("artist_id", "holder_id").agg(F.count("*").alias("weight"))


def museum_closeness(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """One row per artist of ``links``: its numbers of ``holders`` and ``museums``, and its ``closeness``.

    The walk starts at a museum, follows a link with probability ``follow`` and otherwise jumps
    back to a museum. Closeness is the share of time at an artist over the artist's share of all links;
    it is 0 where no museum leads. As links have no direction, it is ``follow`` times the mean closeness
    of the artist's holders, theirs is that of their artists, and museums get a constant more. Chebyshev's
    iteration solves these equations in about a third of the steps that the walk itself would take.
    It goes on until no artist changes by more than the share ``tolerance``.
    """
    if not 0 < follow < 1:
        raise ValueError("follow must lie between 0 and 1")
    links = materialize(links.withColumn("is_museum", is_museum_id("holder_id")))
    holders = materialize(links.groupBy("holder_id", "is_museum").agg(F.sum("weight").alias("held")))
    total, museums, count = holders.agg(F.coalesce(F.sum("held"), F.lit(0)), F.count_if("is_museum"), F.count("*")).first()
    artists = materialize(links.groupBy("artist_id").agg(F.count("*").alias("holders"), F.count_if("is_museum").alias("museums")))
    few = {"holder_id": count <= FEW, "artist_id": artists.count() <= FEW}
    jump = (1 - follow) * total / max(museums, 1)

    def sent(values: DataFrame, by: str) -> DataFrame:
        return F.broadcast(values) if few[by] else values

    def mean_over(values: DataFrame, by: str, to: str) -> DataFrame:
        return links.join(sent(values, by), by).groupBy(to).agg((follow * F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("value"))

    def of_artists(values: DataFrame) -> DataFrame:
        return mean_over(values, "holder_id", "artist_id")

    source = of_artists(holders.select("holder_id", F.when(F.col("is_museum"), jump / F.col("held")).otherwise(0.0).alias("value")))
    # Two steps of the walk shrink any difference by a factor between 0 and follow squared.
    radius = follow ** 2 / 2
    centre = 1 - radius
    rho = radius / centre
    state = materialize(artists.join(sent(source, "artist_id"), "artist_id").select(
        "artist_id", "holders", "museums", F.lit(0.0).alias("closeness"), F.col("value").alias("residual"), (F.col("value") / centre).alias("change")))
    while True:
        moved = of_artists(mean_over(state.select("artist_id", F.col("change").alias("value")), "artist_id", "holder_id"))
        residual: Column = F.col("residual") - F.col("change") + F.col("value")
        after = 1 / (2 * centre / radius - rho)
        # Stored at each step, as the next one reads it twice.
        state = materialize(state.join(sent(moved, "artist_id"), "artist_id").select(
            "artist_id", "holders", "museums", (F.col("closeness") + F.col("change")).alias("closeness"), residual.alias("residual"),
            (after * rho * F.col("change") + 2 * after / radius * residual).alias("change")))
        rho = after
        if state.where(F.abs("change") > tolerance * F.abs("closeness")).isEmpty():
            return state.select("artist_id", "holders", "museums", (F.col("closeness") + F.col("change")).alias("closeness"))


def artist_museum_closeness(t: Mapping[str, DataFrame]) -> DataFrame:
    """Closeness to museums of each artist with a known owner or borrower."""
    return museum_closeness(holder_links(t))
