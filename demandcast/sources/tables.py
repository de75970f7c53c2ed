"""Raw input tables and their fixed schemas.

Columns are always bound **by name** and cast to a fixed type: a reader that binds by position silently swaps
reordered CSV columns.  Raw text columns (``qty``, ``age``, ``NO_OF_MEMBERS``) stay text here; the typed
tables in :mod:`demandcast.sources.ingest` parse them leniently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw column types of each input, in the order the tables are written.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "ration_txn": [
        ("TXN_NO", "bigint"),
        ("card_no", "string"),
        ("MEMBER_ID", "int"),
        ("MEMBERNAME_ENG", "string"),
        ("TXNDATETIME2", "timestamp_ntz"),
        ("home_fps", "string"),
        ("card_category", "string"),
        ("ALLOTMENT_MONTH", "timestamp_ntz"),
        ("COMMODITY_CODE", "int"),
        ("qty", "string"),
    ],
    "later_txn": [
        ("TXN_NO", "bigint"),
        ("card_no", "string"),
        ("TXNDATETIME2", "timestamp_ntz"),
        ("home_fps", "string"),
        ("card_category", "string"),
        ("ALLOTMENT_MONTH", "timestamp_ntz"),
        ("COMMODITY_CODE", "int"),
        ("qty", "string"),
    ],
    "ration_cards": [
        ("card_no", "string"),
        ("FAMILY_HEAD_ENG", "string"),
        ("name", "string"),
        ("CARD_TYPE", "string"),
        ("NO_OF_MEMBERS", "string"),
    ],
    "card_members": [
        ("card_no", "string"),
        ("MEMBERNAME_ENG", "string"),
        ("slno", "int"),
        ("age", "string"),
        ("gender", "string"),
        ("relation", "string"),
        ("member_id", "bigint"),
    ],
    "saved_forecasts": [
        ("run_id", "bigint"),
        ("level", "string"),
        ("created_at", "timestamp_ntz"),
        ("card_no", "string"),
        ("home_fps", "string"),
        ("COMMODITY_CODE", "int"),
        ("predicted_qty_kg", "double"),
        ("prediction_month", "string"),
    ],
    "code_labels": [
        ("code", "string"),
        ("kind", "string"),
        ("label", "string"),
    ],
}


def struct_type(table: str) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in RAW_SCHEMAS[table]))


def bind_by_name(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name, in schema order, cast to their fixed types.

    Text sources cast leniently (``try_cast``): an unreadable id or time becomes NULL rather than stopping a
    load of millions of lines.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, dtype in RAW_SCHEMAS[table]:
        src = present.get(name.lower())
        if src is None:
            raise ValueError(f"input for {table} lacks column {name!r}; found {df.columns}")
        col = F.col(f"`{src}`")
        if dict(df.dtypes)[src] != dtype:
            col = col.try_cast(dtype)
        cols.append(col.alias(name))
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw input from Parquet or CSV (by extension), bound by name to its fixed schema."""
    if path.lower().endswith(".csv") or os.path.basename(path.rstrip("/")).lower().endswith("_csv"):
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("nullValue", "")
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return bind_by_name(df, table)


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{table}.{fmt}")


def load(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Raw input ``table`` of a data folder holding one ``<table>.parquet`` (or ``<table>.csv``) per input."""
    return read_raw(spark, table_path(data_dir, table, fmt), table)
