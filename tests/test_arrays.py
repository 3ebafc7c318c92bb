"""JSON arrays cut into records by many tasks, on files made up for the test."""

import json
import random

import pytest

from gavel.plans import ingest
from gavel.sources.arrays import MalformedRecords, read_record_array


@pytest.fixture
def small_splits(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def records(pick):
    texts = ["", "}", "{", '"', "\\", '\\"}', "},{", "é漢😀", "[", "] ", "a" * 400, "\n"]
    for n in range(pick.randrange(60)):
        yield {"n": n, "t": "".join(pick.choice(texts) for _ in range(pick.randrange(6))), "in": [{"x": {"}": pick.choice(texts)}}] * pick.randrange(3)}


def test_records_survive_any_split(spark, small_splits, tmp_path):
    pick, want = random.Random(1), []
    for n in range(12):
        rows = list(records(pick)) if n else []
        want += rows
        (tmp_path / f"{n}.json").write_text(json.dumps(rows, indent=pick.choice([None, 1]), ensure_ascii=pick.random() < 0.5) + pick.choice(["", "\n"]), encoding="utf-8")
    found = read_record_array(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    assert sorted((json.loads(r.record) for r in found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("text", ['[{"a": 1}', '[{"a": 1', '{"a": 1}', '[{"a": 1} {"a": 2}]', '[{"a": 1}], [{"a": 2}]', '[{"a": 1},]', '[{"a": "x}]', "[{}]]", "[{}}]", "x"])
def test_malformed_files_fail(spark, tmp_path, text):
    (tmp_path / "good.json").write_text('[{"a": 1}, {"a": 2}]')
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(Exception) as error:
        read_record_array(spark, str(tmp_path)).collect()
    assert isinstance(error.value, MalformedRecords) or "MalformedRecords" in str(error.value)


def test_import_names_missing_columns(spark, tmp_path):
    (tmp_path / "bidders.json").write_text('[{"bid_id": "x", "bid_amount": 1.5}, {"bid_id": "y"}]')
    with pytest.raises(ValueError, match="'bidders' lacks required columns: bid_data_id"):
        ingest.import_records(spark, "bidders", str(tmp_path / "bidders.json"), str(tmp_path / "out"))
    (tmp_path / "wrong.json").write_text('[{"bid_id": "x", "bid_data_id": "b", "bid_amount": "much"}]')
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest.import_records(spark, "bidders", str(tmp_path / "wrong.json"), str(tmp_path / "out"))
