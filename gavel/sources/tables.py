"""Declared schemas of the market tables and the loader that applies them.

Tables are read with their declared schema, so a file with a missing or
renamed column fails at once with the table and column names instead of deep
inside a plan. Only the columns a plan selects are read from Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "houses": _schema(("auction_house_id", S), ("auction_house_name", S), ("location", S),
                      ("auction_house_rating", L), ("founded_year", L), ("annual_auctions", L)),
    "galleries": _schema(("gallery_id", S), ("name", S), ("location", S), ("number_of_artists", L)),
    "museums": _schema(("museum_id", S), ("name", S), ("location", S), ("age", L),
                       ("annual_visitors", S)),
    "dealers": _schema(("dealer_id", S), ("gallery_id", S), ("dealer_name", S),
                       ("number_of_artists", L), ("shows", L)),
    "earnings": _schema(("earnings_id", S), ("dealer_id", S), ("year", L), ("earnings", D)),
    "artists": _schema(("artist_id", S), ("name", S), ("nationality", S),
                       ("dealer_ids", T.ArrayType(S, True))),
    "artworks": _schema(("artwork_id", S), ("artist_id", S), ("title", S), ("year_created", L),
                        ("medium", S), ("signed", S), ("artwork_length", D), ("artwork_width", D),
                        ("artwork_height", D), ("insurance_value", D), ("description", S),
                        ("press_index", D), ("institution_score", D), ("gallery_tier_max", D),
                        ("exhibition_count", D)),
    "auctions": _schema(("auction_id", S), ("auction_house_id", S), ("artwork_id", S),
                        ("artist_id", S), ("date_of_auction", S), ("recorded_at", TS)),
    "bid_data": _schema(("bid_data_id", S), ("auction_id", S), ("number_of_bids", L),
                        ("reserve_price", D), ("final_price", D), ("recorded_at", TS)),
    "loans": _schema(("loan_id", S), ("artwork_id", S), ("loan_date", S), ("loan_location", S),
                     ("loan_length", D), ("loaner_id", S), ("artist_id", S)),
    "ownership": _schema(("ownership_id", S), ("artwork_id", S), ("collector_museum_id", S),
                         ("ownership_start", S), ("ownership_end", S)),
    "provenance": _schema(("provenance_id", S), ("artwork_id", S), ("source", S), ("date", S),
                          ("owner", S), ("acquisition_method", S)),
    "bidders": _schema(("bid_id", S), ("bid_data_id", S), ("bid_amount", D)),
    "valuations": _schema(("artwork_id", S), ("ensemble_value", D), ("lower", D), ("upper", D),
                          ("confidence", D), ("fetched_at", TS)),
    "valuation_requests": _schema(("request_id", S), ("artwork_id", S)),
}

# The id column of each table. Rows sharing an id in the tables marked here are
# exact copies, so keeping one row per id removes them.
ID_COLUMNS = {
    "houses": "auction_house_id", "galleries": "gallery_id", "museums": "museum_id",
    "dealers": "dealer_id", "earnings": "earnings_id", "artists": "artist_id",
    "artworks": "artwork_id", "auctions": "auction_id", "bid_data": "bid_data_id",
    "loans": "loan_id", "ownership": "ownership_id", "provenance": "provenance_id",
    "bidders": "bid_id", "valuations": "artwork_id", "valuation_requests": "request_id",
}
COPIED_TABLES = frozenset({"earnings", "auctions", "bid_data", "loans", "provenance", "bidders"})


def conform(df: DataFrame, table: str, required: Iterable[str] | None = None,
            aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Rename aliased columns, check the required ones and cast to the declared types.

    Fails naming the table and every missing column.
    """
    if aliases:
        present = {a: c for a, c in aliases.items() if a in df.columns and c not in df.columns}
        if present:
            df = df.withColumnsRenamed(present)
    schema = SCHEMAS[table]
    need = list(required) if required is not None else [f.name for f in schema.fields]
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table from ``root/<table>.parquet`` and check it against its schema."""
    path = os.path.join(root, f"{table}.parquet")
    df = spark.read.parquet(path)
    return conform(df, table)


class TableSet(Mapping):
    """Lazily loaded tables of one folder; each is read at most once per set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._building: dict[str, Lock] = {}

    def replaced(self, **frames: DataFrame) -> TableSet:
        """The same tables but for those given; nothing derived from the old ones is shared."""
        other = TableSet(self.spark, self.root)
        other._frames = {**self._frames, **frames}
        return other

    def derived(self, name: str, build) -> DataFrame:
        """An intermediate table shared by several steps of one job, built once, also if they run at the same time."""
        with self._building.setdefault(name, Lock()):
            if name not in self._derived:
                self._derived[name] = build()
            return self._derived[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def load_tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def shared(t: Mapping[str, DataFrame], name: str, build) -> DataFrame:
    """Build an intermediate once per table set and keep it checkpointed in the shared folder.

    Several aggregates of one job read the same joined rows (the lot table, an
    artist's quarterly prices); storing them once replaces repeated scans and
    shuffles, and cuts the lineage so a lost executor recomputes little.
    A plain mapping of tables gets the plan without storing it.
    """
    if not hasattr(t, "derived"):
        return build()

    def stored() -> DataFrame:
        from gavel.session import checkpoint_dir
        checkpoint_dir(t.spark)
        return build().checkpoint(eager=True)

    return t.derived(name, stored)
