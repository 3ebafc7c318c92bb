"""Closeness to museums against the walk itself, on small graphs made up for the test."""

import random

import numpy as np
import pytest

from gavel.plans import closeness
from tests.test_market import tables


def walked(links, follow=0.85):
    """Long-run shares of the walk's time over shares of links, by taking steps until nothing changes."""
    artists, holders = sorted({a for a, _, _ in links}), sorted({h for _, h, _ in links})
    place = {node: i for i, node in enumerate([*artists, *holders])}
    weight = np.zeros((len(place), len(place)))
    for a, h, w in links:
        weight[place[a], place[h]] = weight[place[h], place[a]] = w
    start = np.array([float(node.startswith("MUSEUM-")) for node in place])
    if not start.any():
        return dict.fromkeys(artists, 0.0)
    start /= start.sum()
    share = start
    for _ in range(400):
        share = (1 - follow) * start + follow * share @ (weight / weight.sum(axis=1, keepdims=True))
    return {a: share[place[a]] / (weight[place[a]].sum() * 2 / weight.sum()) for a in artists}


def got(links):
    return {r.artist_id: r.closeness for r in closeness.museum_closeness(links).collect()}


@pytest.mark.parametrize("few", [closeness.FEW, 0])
def test_closeness_equals_the_walk(spark, monkeypatch, few):
    monkeypatch.setattr(closeness, "FEW", few)
    pick = random.Random(3)
    links = {(f"A{pick.randrange(40)}", pick.choice(["MUSEUM-1", f"MUSEUM-{pick.randrange(5)}", f"C{pick.randrange(60)}"])): pick.randrange(1, 9) for _ in range(120)}
    # A long chain away from the museums, and artists that no museum leads to.
    links |= {(f"L{i}", f"K{i + j}"): 1 + i % 3 for i in range(12) for j in (0, 1)} | {("L0", "MUSEUM-1"): 1, ("X", "KX"): 2, ("Y", "KX"): 1}
    rows = [(*pair, w) for pair, w in links.items()]
    found, want = got(spark.createDataFrame(rows, "artist_id string, holder_id string, weight long")), walked(rows)
    assert found == pytest.approx(want, rel=1e-4) and found["X"] == found["Y"] == 0 < found["L11"]


def test_links_count_works_once(spark):
    own = [("w1", "museum-1"), ("w1", "MUSEUM-1"), ("w2", "Museum-1"), ("w3", "COL-1"), ("w4", "COL-9"), ("zz", "COL-1"), (None, "COL-1"), ("w1", None)]
    t = tables(spark, artworks=[{"artwork_id": f"w{i}", "artist_id": a, "title": ""} for i, a in enumerate(["B", "A", "A", "B", None])],
               ownership=[{"ownership_id": str(i), "artwork_id": w, "collector_museum_id": h} for i, (w, h) in enumerate(own)],
               loans=[{"loan_id": i, "artwork_id": "w3", "loaner_id": "MUSEUM-1"} for i in ("x", "x", "y")])
    links = closeness.holder_links(t)
    assert {tuple(r) for r in links.collect()} == {("A", "MUSEUM-1", 2), ("B", "COL-1", 1), ("B", "MUSEUM-1", 1)}
    rows = {r.artist_id: (r.holders, r.museums) for r in closeness.artist_museum_closeness(t).collect()}
    assert rows == {"A": (1, 1), "B": (2, 1)}


def test_closeness_without_museums_or_links(spark):
    schema = "artist_id string, holder_id string, weight long"
    assert got(spark.createDataFrame([("A", "C", 3)], schema)) == {"A": 0.0}
    assert got(spark.createDataFrame([], schema)) == {}
