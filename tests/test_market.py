"""Price index, comparable sales, and the readers' score tables, on small tables made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gavel import jobs
from gavel.plans import houses, market
from gavel.sources import load_tables
from gavel.sources.tables import SCHEMAS
from tests.conftest import data_root

NOW = dt.datetime(2026, 1, 1)


def tables(spark, **rows):
    """All tables, with the given rows (as dictionaries) in place of stored ones, and the others empty."""
    frames = {name: spark.createDataFrame([[row.get(f.name) for f in schema] for row in rows.get(name, [])], schema) for name, schema in SCHEMAS.items()}
    return load_tables(spark, data_root("sf0.001")).replaced(**frames)


def sales(spark, sold):
    """Tables with one artist's works, sold as (work, date, price)."""
    works = sorted({w for w, _, _ in sold})
    return tables(spark, artworks=[{"artwork_id": w, "artist_id": "A", "title": w} for w in works],
                  auctions=[{"auction_id": f"L{i}", "artwork_id": w, "auction_house_id": "H", "date_of_auction": d, "recorded_at": NOW} for i, (w, d, _) in enumerate(sold)],
                  bid_data=[{"bid_data_id": f"B{i}", "auction_id": f"L{i}", "final_price": p, "recorded_at": NOW} for i, (_, _, p) in enumerate(sold)])


def index(spark, sold):
    return {r.year: (r.pairs, r.price_index and round(r.price_index, 6)) for r in market.repeat_sales_index(sales(spark, sold)).collect()}


def test_index_of_one_work(spark):
    sold = [("w", "2010-05-01", 100.0), ("w", "2012-01-01", 200.0), ("w", "2012-02-01", 250.0), ("w", "2015-01-01", 125.0), ("x", "2011-01-01", 9.0)]
    assert index(spark, sold) == {2010: (1, 100), 2012: (2, 200), 2015: (1, 100)}
    assert index(spark, [(w, d, 7 * p) for w, d, p in sold]) == index(spark, sold)
    assert index(spark, sold[-1:]) == {}


def test_index_fits_all_pairs_and_leaves_out_unlinked_years():
    pick = random.Random(1)
    years = [2001, 2003, 2004, 2007, 2008]
    pairs = [(s, t, pick.randrange(1, 9), pick.uniform(-3, 3)) for s in years for t in years if s < t and (s, t) != (2001, 2008)]
    got = market.fit_index([*pairs, (2002, 2005, 4, 1.0)])
    rows = np.array([[np.sqrt(n) * ((y == t) - (y == s)) for y in years[1:]] for s, t, n, _ in pairs])
    level = np.linalg.lstsq(rows, np.array([r / np.sqrt(n) for _, _, n, r in pairs]), rcond=None)[0]
    assert [g[0] for g in got] == sorted([*years, 2002, 2005]) and [g[2] for g in got if g[0] in (2002, 2005)] == [None, None]
    assert np.allclose([g[2] for g in got if g[0] in years], 100 * np.exp([0, *level]))


def test_comparables_of_an_artist_with_most_works(spark):
    pick, rows = random.Random(2), []
    works = [{"artwork_id": f"W{i:03}", "artist_id": "A" if i % 9 else "B", "title": "", "medium": pick.choice(["Oil", " oil ", "ink"]),
              "artwork_length": float(pick.choice([10, 10, 20, 1000 + i % 7 / 1000])), "artwork_width": pick.choice([5.0, 1000.0, 0.0])} for i in range(250)]
    for i in range(400):
        rows.append((f"W{pick.choice([0, 1, 1, 1, pick.randrange(250)]):03}", f"20{pick.randrange(10, 14)}-01-0{pick.randrange(1, 4)}", float(i + 1)))
    lots = [{"auction_id": f"L{i}", "artwork_id": w, "date_of_auction": d, "recorded_at": NOW} for i, (w, d, _) in enumerate(rows)]
    bids = [{"bid_data_id": f"B{i:03}", "auction_id": f"L{i}", "final_price": p, "recorded_at": NOW} for i, (_, _, p) in enumerate(rows)]
    got = {}
    for r in sorted(market.comparable_sales(tables(spark, artworks=works, auctions=lots, bid_data=bids)).collect()):
        got.setdefault(r.artwork_id, []).append((r.size_gap, r.bid_data_id))
    by_id = {w["artwork_id"]: w for w in works}
    size = {w: np.log1p(v["artwork_length"] * v["artwork_width"]) for w, v in by_id.items()}
    for work, v in by_id.items():
        near = sorted((round(abs(size[w] - size[work]), 6), -int(d.replace("-", "")), f"B{i:03}") for i, (w, d, _) in enumerate(rows) if w != work
                      and by_id[w]["artist_id"] == v["artist_id"] and by_id[w]["medium"].strip().lower() == v["medium"].strip().lower())
        assert got.get(work, []) == [(pytest.approx(g), b) for g, _, b in near[:5]]


def test_house_report_counts_kept_bids(spark):
    lots = [{"auction_id": f"L{i}", "auction_house_id": h, "date_of_auction": "2025-01-01", "recorded_at": NOW} for i, h in enumerate("HHKN")]
    bids = [{"bid_data_id": f"B{i}", "auction_id": f"L{i}", "number_of_bids": n, "reserve_price": r, "final_price": p, "recorded_at": NOW}
            for i, (n, r, p) in enumerate([(None, 100.0, 150.0), (4, 100.0, 50.0), (9, None, 10.0), (None, None, 5.0)])]
    kept = [{"bid_id": b, "bid_data_id": "B0", "bid_amount": 1.0} for b in ("x", "y", "y", "z")] + [{"bid_id": "n", "bid_data_id": None}]
    names = [{"auction_house_id": h, "auction_house_name": f"House {h}"} for h in "HKNZ"]
    t = tables(spark, houses=names, auctions=lots, bid_data=bids, bidders=kept)
    got = {r.auction_house_id: r for r in houses.house_report(t, 2025, NOW).collect()}
    h = got["H"]
    assert set(got) == {"H", "K", "N"} and (h.clearance_rate, h.avg_bids, h.median_premium, h.auction_house_name, h.location) == (0.5, 3.5, 0.0, "House H", None)
    assert tuple(h.drivers_json) == (2, 2, 1, None) and h.created_at == NOW and h.confidence == 0.311
    assert (got["N"].auction_house_score, got["N"].auction_house_tier, got["N"].avg_bids, got["K"].clearance_rate) == (None, "Tier 3", None, 0)


def test_score_tables_match_the_scores(spark):
    root = data_root("odd")
    table = jobs.gallery_score_table(spark, root)
    pairs = table.join(jobs.gallery_scores(spark, root).select("dealer_id", F.col("gallery_score").alias("s")), "dealer_id", "full")
    assert pairs.where("not gallery_score <=> s").count() == 0 and table.select("created_at").distinct().count() == 1
    assert jobs.house_score_table(spark, root).count() == jobs.house_scores(spark, root).count()
