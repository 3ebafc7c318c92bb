import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources import (conform, read_assignments, read_predictions, read_records, read_string_list,
                           write_csv, write_records)
from gavel.sources.tables import SCHEMAS


def test_json_array_round_trip(spark, tmp_path):
    # Made-up house records for the test.
    rows = [{"auction_house_id": "AH-1", "auction_house_name": "North", "location": "A, B",
             "auction_house_rating": 80, "founded_year": 1900, "annual_auctions": None}]
    src = tmp_path / "houses.json"
    src.write_text(json.dumps(rows))
    df = read_records(spark, str(src), SCHEMAS["houses"])
    assert df.count() == 1 and df.first()["auction_house_rating"] == 80
    out = str(tmp_path / "out")
    write_records(df.select("auction_house_id", F.struct("founded_year", "annual_auctions").alias("drivers")), out)
    back = spark.read.json(out)
    assert back.first()["drivers"]["annual_auctions"] is None


def test_malformed_json_fails(spark, tmp_path):
    src = tmp_path / "bad.json"
    src.write_text('[{"auction_house_id": "AH-1",')
    with pytest.raises(Exception):
        read_records(spark, str(src), SCHEMAS["houses"]).collect()


def test_string_list_and_assignments(spark, tmp_path):
    (tmp_path / "cities.json").write_text(json.dumps(["Tessaly, Orrin", "Valdoro, Pell"]))
    got = [r["value"] for r in read_string_list(spark, str(tmp_path / "cities.json")).collect()]
    assert got == ["Tessaly, Orrin", "Valdoro, Pell"]
    (tmp_path / "split.json").write_text(json.dumps({"W-1": "train", "W-2": "test"}))
    got = {r["artwork_id"]: r["stage"] for r in read_assignments(spark, str(tmp_path / "split.json")).collect()}
    assert got == {"W-1": "train", "W-2": "test"}


def test_predictions_csv(spark, tmp_path):
    df = spark.createDataFrame([(101, 1.5), (102, 2.5)], "artwork_id long, y_pred double")
    write_csv(df, str(tmp_path / "p"))
    got = read_predictions(spark, str(tmp_path / "p"), "pred_tree")
    assert dict(got.dtypes) == {"artwork_id": "string", "pred_tree": "double"}
    assert sorted(r["pred_tree"] for r in got.collect()) == [1.5, 2.5]


def test_conform_names_missing_columns(spark):
    df = spark.createDataFrame([("AH-1",)], "auction_house_id string")
    with pytest.raises(ValueError, match="auction_house_name"):
        conform(df, "houses")
    renamed = conform(spark.createDataFrame([("AH-1", "N")], "house_id string, auction_house_name string"),
                      "houses", required=["auction_house_id", "auction_house_name"],
                      aliases={"house_id": "auction_house_id"})
    assert renamed.columns == ["auction_house_id", "auction_house_name"]
