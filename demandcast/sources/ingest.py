"""Typed tables of the three raw inputs.

``typed_*`` are lazy column mappings (one narrow projection, no shuffle); ``ingest_*`` also write the typed table
and report what failed to parse.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.parsing import month_start, parse_number

log = logging.getLogger("demandcast.ingest")

TYPED_TXN_COLUMNS = [
    "TXN_NO", "card_no", "MEMBER_ID", "MEMBERNAME_ENG", "TXNDATETIME2", "home_fps", "card_category",
    "ALLOTMENT_MONTH", "COMMODITY_CODE", "qty", "allotment_year", "allotment_month_num",
    "allotment_yearmonth", "txn_year", "txn_month", "txn_day_of_week",
]


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Collection lines with ``qty`` as a number and date parts of the allotment month and collection time.

    The month number is ``allotment_month_num``: column names ignore case in Spark, so a column called
    ``allotment_month`` would silently replace ``ALLOTMENT_MONTH``, the time axis.
    """
    am = F.col("ALLOTMENT_MONTH")
    ts = F.col("TXNDATETIME2")
    return raw.select(
        "TXN_NO", "card_no", "MEMBER_ID", "MEMBERNAME_ENG", "TXNDATETIME2", "home_fps", "card_category",
        "ALLOTMENT_MONTH", "COMMODITY_CODE",
        parse_number("qty").alias("qty"),
        F.year(am).alias("allotment_year"),
        F.month(am).alias("allotment_month_num"),
        month_start(am).alias("allotment_yearmonth"),
        F.year(ts).alias("txn_year"),
        F.month(ts).alias("txn_month"),
        F.weekday(ts).alias("txn_day_of_week"),
    )


def typed_members(raw: DataFrame) -> DataFrame:
    """Household members with ``age`` as a number (``34.0`` gives 34; ``4O``, ``NA``, blanks give NULL)."""
    return raw.select(
        "card_no", "MEMBERNAME_ENG", "slno", parse_number("age").alias("age"), "gender", "relation", "member_id"
    )


def typed_cards(raw: DataFrame) -> DataFrame:
    """Cards with ``NO_OF_MEMBERS`` as a number; ids and types exactly as written."""
    return raw.select(
        "card_no", "FAMILY_HEAD_ENG", "name", "CARD_TYPE", parse_number("NO_OF_MEMBERS").alias("NO_OF_MEMBERS")
    )


def unparsable_count(raw: DataFrame, column: str) -> DataFrame:
    """One row: how many non-null raw values of ``column`` failed to parse as a number."""
    return raw.agg(
        F.count_if(F.col(column).isNotNull() & parse_number(column).isNull()).alias(f"unparsable_{column}")
    )


def repeated_card_numbers(raw_cards: DataFrame) -> DataFrame:
    """Card numbers listed more than once, with how often."""
    return raw_cards.groupBy("card_no").agg(F.count(F.lit(1)).alias("num_rows")).where("num_rows > 1")


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_transactions(raw: DataFrame, path: str) -> DataFrame:
    """Write the typed transaction table to ``path`` and return it as read back.

    Logs how many quantities failed to parse.  Lines are written as they are; repeated lines stay.
    """
    bad = unparsable_count(raw, "qty").first()[0]
    log.info("transactions: %d quantities failed to parse", bad)
    _write(typed_transactions(raw), path)
    return raw.sparkSession.read.parquet(path).select(*TYPED_TXN_COLUMNS)


def ingest_members(raw: DataFrame, path: str) -> DataFrame:
    bad = unparsable_count(raw, "age").first()[0]
    log.info("members: %d ages failed to parse", bad)
    _write(typed_members(raw), path)
    return raw.sparkSession.read.parquet(path)


def ingest_cards(raw: DataFrame, path: str) -> DataFrame:
    """Write the typed card table; logs card numbers that occur more than once."""
    dup = repeated_card_numbers(raw).agg(F.count(F.lit(1)), F.sum("num_rows")).first()
    log.info("cards: %d card numbers occur more than once (%s rows)", dup[0], dup[1])
    _write(typed_cards(raw), path)
    return raw.sparkSession.read.parquet(path)
