"""Price explanations against the same model solved as one dense system, on sales made up for the test."""

import random

import numpy as np
import pytest

from gavel.plans import explain
from tests.test_market import NOW, tables

PARTS = ["by_size", "by_medium", "by_signed", "by_artist", "by_house", "by_date"]


@pytest.fixture(scope="module")
def explained(spark):
    pick = random.Random(5)
    works = [{"artwork_id": f"W{i}", "artist_id": f"A{min(pick.randrange(30), pick.randrange(30))}", "title": "", "medium": pick.choice(["Oil", " oil", "ink", "", None]),
              "signed": pick.choice(["yes", "no", None]), "artwork_length": pick.choice([None, 0.0, float("nan"), 30.0, 80.0, -1.0]),
              "artwork_width": pick.uniform(5, 90), "artwork_height": 3.0} for i in range(150)]
    works.append(dict(works[0], artwork_id="WN", artist_id="new"))
    lots, bids, by_id = [], [], {w["artwork_id"]: w for w in works}
    for i in range(500):
        w = "WN" if i == 499 else f"W{pick.randrange(150)}"
        house, year = pick.choice(["H1", "H1", "H2", None]), pick.randrange(2010, 2024)
        if i == 499:
            house, year = "HN", 2023
        price = np.exp(5 + 0.4 * np.log(by_id[w]["artwork_width"]) + hash_of(by_id[w]["artist_id"]) + 0.5 * (house == "H2") + 0.05 * (year - 2015) + pick.gauss(0, 0.1))
        lots.append({"auction_id": f"L{i}", "auction_house_id": house, "artwork_id": w, "date_of_auction": f"{year}-0{pick.randrange(1, 10)}-11", "recorded_at": NOW})
        bids += [{"bid_data_id": f"B{i}", "auction_id": f"L{i}", "final_price": float(price), "recorded_at": NOW}] * (1 + (i % 50 == 0))
    frame = explain.price_explanations(tables(spark, artworks=works, auctions=lots, bid_data=bids)).toPandas()
    facts = {b["bid_data_id"]: (by_id[lot["artwork_id"]], lot, np.log1p(b["final_price"])) for b, lot in
             ((b, lots[int(b["auction_id"][1:])]) for b in bids)}
    return frame, facts


def hash_of(artist):
    return sum(map(ord, artist)) % 7 / 3


def test_terms_add_up_and_average_nothing(explained):
    frame, facts = explained
    assert len(frame) == len(facts) == frame["bid_data_id"].nunique() and np.isfinite(frame[[*PARTS, "base"]]).all(axis=None)
    assert frame["base"].nunique() == 1 and np.allclose(frame["base"] + frame[PARTS].sum(axis=1), frame["y_pred_log"])
    assert np.allclose(frame.loc[frame["stage"] == "train", PARTS].mean(), 0, atol=1e-9)
    new = frame[frame["bid_data_id"] == "B499"].iloc[0]
    assert new["by_artist"] == new["by_house"] == 0 and new["stage"] == "test"


def test_estimates_equal_the_dense_solution(explained):
    frame, facts = explained
    def row(work, lot):
        sides = [work[s] if work[s] and work[s] > 0 else None for s in explain.SIDES]
        date = np.datetime64(lot["date_of_auction"])
        season = 2 * np.pi * (int((date - date.astype("M8[Y]")).astype(int)) + 1) / 365.25
        medium = work["medium"] if work["medium"] is None else work["medium"].strip().lower()
        return ([1.0] + [np.log1p(s) if s else 0.0 for s in sides] + [float(bool(s)) for s in sides] + [float(work["signed"] == "yes")]
                + [int((date - np.datetime64("2015-01-01")).astype(int)) / 365.25, np.sin(season), np.cos(season)],
                [("medium", medium), ("house", lot["auction_house_id"]), ("artist", work["artist_id"])])
    made = {b: row(work, lot) for b, (work, lot, _) in facts.items()}
    train = frame.loc[frame["stage"] == "train", "bid_data_id"].tolist()
    levels = sorted({lv for b in train for lv in made[b][1]}, key=str)
    x = {b: np.array(numbers + [float(lv in own) for lv in levels]) for b, (numbers, own) in made.items()}
    a, y = np.array([x[b] for b in train]), np.array([facts[b][2] for b in train])
    ridge = np.r_[0, np.full(10, 1e-6 * len(train)), np.full(len(levels), explain.PRIOR)]
    beta = np.linalg.solve(a.T @ a + np.diag(ridge), a.T @ y)
    for r in frame[frame["bid_data_id"] != "B499"].itertuples():
        if set(made[r.bid_data_id][1]) <= set(levels):
            assert r.y_pred_log == pytest.approx(x[r.bid_data_id] @ beta, abs=1e-6)
    test = frame[frame["stage"] == "test"]
    errors = [abs(facts[r.bid_data_id][2] - r.y_pred_log) for r in test.itertuples() if r.bid_data_id != "B499"]
    assert np.mean(errors) < 0.2


def test_no_sales_to_learn_from(spark):
    with pytest.raises(ValueError, match="no sales"):
        explain.price_explanations(tables(spark))
