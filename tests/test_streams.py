"""Bid records that arrive out of order, over a stop and restart."""

import datetime as dt
import tempfile

from gavel.sources.tables import SCHEMAS
from gavel.streaming.lots import dedup_bid_records, house_quarter_stats


def test_late_records_pass_once_over_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="gavel-stream-")

    def arrive(*rows):
        made = [(i, f"A{i}", 3, None, 10.0, at and dt.datetime(at, 1, 1)) for i, at in rows]
        spark.createDataFrame(made, SCHEMAS["bid_data"]).coalesce(1).write.mode("append").parquet(f"{folder}/in")

    def run():
        return sorted(r.bid_data_id for r in dedup_bid_records(spark, f"{folder}/in", f"{folder}/out", f"{folder}/state").collect())
    arrive(("1", 2025), ("1", 2025), ("2", None))
    assert run() == ["1", "2"]
    arrive(("3", 2012), ("1", 2025), ("2", None))
    arrive(("3", 2012), ("4", 2011))
    assert run() == ["1", "2", "3", "4"] == run()


def test_lots_count_once_in_any_order_over_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="gavel-stream-")

    def arrive(table, *rows):
        spark.createDataFrame(list(rows), SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")

    def run():
        out = house_quarter_stats(spark, f"{folder}/auctions", f"{folder}/bid_data", f"{folder}/out", f"{folder}/state")
        return sorted(tuple(r) for r in out.collect())

    def auction(i, year):
        return (i, "H", "W", None, f"{year}-02-03", dt.datetime(year, 2, 4))

    def bid(i, lot, price, year):
        return (i, lot, 3, None, price, dt.datetime(year, 2, 5))
    arrive("auctions", auction("A", 2025), auction("A", 2025))
    arrive("bid_data", bid("1", "A", 5.0, 2025), bid("2", "B", 7.0, 2012))
    recent, old = dt.date(2025, 3, 31), dt.date(2012, 3, 31)
    assert run() == [("H", recent, 1, 5.0)]
    # An old auction comes after its bid record, and copies come again.
    arrive("auctions", auction("B", 2012), auction("A", 2025))
    arrive("bid_data", bid("1", "A", 5.0, 2025), bid("3", "A", None, 2025))
    assert run() == [("H", old, 1, 7.0), ("H", recent, 2, 5.0)] == run()
