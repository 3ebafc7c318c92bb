import os

import pytest

from gavel.plans import ingest
from tests.oracle import run_sql


def test_ingest_keeps_known_lots_and_quarantines_the_rest(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path / "ingest")
    lots = ingest.ingest_lots(spark, os.path.join(root, "auctions.parquet"), os.path.join(root, "bid_data.parquet"), out)
    want = run_sql(root, """
        WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT auction_id FROM auctions)
        SELECT count(*) FILTER (WHERE b.auction_id IN (SELECT auction_id FROM a)) AS known,
               count(*) FILTER (WHERE b.auction_id IS NULL) AS null_ids,
               count(*) FILTER (WHERE b.auction_id IS NOT NULL AND b.auction_id NOT IN (SELECT auction_id FROM a))
                 AS unknown
        FROM b""").iloc[0]
    assert lots.count() == want["known"] == lots.select("bid_data_id").distinct().count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    reasons = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert reasons.get("null auction_id", 0) == want["null_ids"]
    assert reasons.get("unknown auction_id", 0) == want["unknown"]


def test_ingest_fails_naming_missing_columns(spark, tmp_path):
    bad = str(tmp_path / "auctions.parquet")
    spark.createDataFrame([("X-1",)], "auction_id string").write.parquet(bad)
    with pytest.raises(ValueError, match="auction_house_id"):
        ingest.ingest_lots(spark, bad, bad, str(tmp_path / "out"))


def test_ingest_reads_json_records(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    paths = {}
    for table in ("auctions", "bid_data"):
        paths[table] = str(tmp_path / table)
        spark.read.parquet(os.path.join(root, f"{table}.parquet")).write.option("ignoreNullFields", False).json(paths[table])
    lots = ingest.ingest_lots(spark, paths["auctions"], paths["bid_data"], str(tmp_path / "from_json"), "json")
    same = ingest.ingest_lots(spark, os.path.join(root, "auctions.parquet"), os.path.join(root, "bid_data.parquet"),
                              str(tmp_path / "from_parquet"))
    assert lots.count() == same.count() > 0 and lots.exceptAll(same).isEmpty()
