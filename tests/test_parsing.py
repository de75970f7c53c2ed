"""Lenient parsing, fixed codes, date parts and by-name binding."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandcast.functions.codes import encode_card_type
from demandcast.functions.parsing import card_key, clean_key, parse_number, shop_id
from demandcast.sources.ingest import typed_transactions
from demandcast.sources.tables import read_raw
from tests import fixture as fx


@pytest.mark.parametrize("text,value", [
    ("25", 25.0), ("12.00", 12.0), ("  7 ", 7.0), ("\t3.5\n", 3.5), ("-2", -2.0), ("+4", 4.0), ("12.", 12.0),
    (".5", 0.5), ("1e3", 1000.0), ("0", 0.0), ("007", 7.0),
    ("", None), ("NA", None), ("NaN", None), ("null", None), ("-", None), ("1O.00", None), ("1d", None),
    ("Infinity", None), ("4 0", None), (None, None),
])
def test_parse_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number("t").alias("v")).first()["v"]
    assert got == value


def test_card_type_codes_are_fixed(spark):
    df = spark.createDataFrame([("A",), ("PH",), ("S",), (" ph",), ("a",), (None,), ("X",)], "t string")
    got = [r[0] for r in df.select(encode_card_type("t")).collect()]
    assert got == [0, 1, 2, 1, 1, 1, 1]


def test_date_parts_keep_the_time_axis(spark):
    t = typed_transactions(fx.raw_lines(spark)).where("TXN_NO = 3").first()
    assert t["ALLOTMENT_MONTH"] == dt.datetime(2025, 4, 1)
    assert t["allotment_month_num"] == 4 and t["allotment_year"] == 2025
    assert t["allotment_yearmonth"] == dt.date(2025, 4, 1)
    # 2025-04-04 is a Friday: Monday is 0.
    assert t["txn_day_of_week"] == 4


def test_mid_month_allotment_joins_its_month(spark):
    raw = fx.raw_lines(spark).withColumn("ALLOTMENT_MONTH", F.lit(dt.datetime(2024, 3, 17, 8, 0)))
    assert typed_transactions(raw).select("allotment_yearmonth").distinct().first()[0] == dt.date(2024, 3, 1)


def test_csv_binds_by_name(spark, tmp_path):
    path = os.path.join(tmp_path, "cards.csv")
    # Columns deliberately out of order; values are made up for the test.
    with open(path, "w") as f:
        f.write("NO_OF_MEMBERS,CARD_TYPE,card_no,name,FAMILY_HEAD_ENG\n4.0,PH,0012,shop 1,Head One\n")
    row = read_raw(spark, path, "ration_cards").first()
    assert (row["card_no"], row["CARD_TYPE"], row["NO_OF_MEMBERS"]) == ("0012", "PH", "4.0")


def test_spellings_of_a_key(spark):
    df = spark.createDataFrame([("0012", "12345.0"), (" 12\t", " ph"), ("0", " "), (None, None)], "a string, b string")
    rows = df.select(card_key("a"), shop_id("b"), clean_key("b")).collect()
    assert [tuple(r) for r in rows] == [("12", "12345", "12345"), ("12", " ph", "PH"), ("", " ", None), (None, None, None)]
