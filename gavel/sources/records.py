"""Record files: JSON arrays of records, bare JSON lists and maps, prediction CSVs, and writers.

Large files are split between tasks, also those that hold one JSON array. Malformed
input fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.arrays import read_record_array


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json_array") -> DataFrame:
    """Records with a declared schema from a JSON array file (``json_array``), JSON Lines or Parquet."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "json_array":
        return read_record_array(spark, path).select(F.from_json("record", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_string_list(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """A bare JSON array of strings, one row per element."""
    text = spark.read.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), T.ArrayType(T.StringType()), {"mode": "FAILFAST"})
    return text.select(F.explode(parsed).alias(column))


def read_assignments(spark: SparkSession, path: str, key: str = "artwork_id", value: str = "stage") -> DataFrame:
    """A JSON object from id to stage, as (key, value) rows."""
    text = spark.read.text(path, wholetext=True)
    parsed = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()), {"mode": "FAILFAST"})
    return text.select(F.explode(parsed).alias(key, value))


def read_predictions(spark: SparkSession, path: str, alias: str, key: str = "artwork_id") -> DataFrame:
    """A prediction CSV with a header: the id as text and ``y_pred`` or ``y_pred_log`` renamed to ``alias``."""
    df = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    source = "y_pred_log" if "y_pred_log" in df.columns else "y_pred"
    if source not in df.columns or key not in df.columns:
        raise ValueError(f"{path} needs columns {key} and y_pred or y_pred_log; it has {df.columns}")
    return df.select(F.col(key).cast("string").alias(key), F.col(source).cast("double").alias(alias))


def write_records(df: DataFrame, path: str) -> None:
    """Nested records as UTF-8 JSON Lines, nulls written out."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Flat rows as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)
