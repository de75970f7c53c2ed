"""A hand-sized set of raw inputs whose results are worked out by hand.

All ids, names and quantities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from demandcast.sources.tables import struct_type


def month(y: int, m: int) -> dt.datetime:
    return dt.datetime(y, m, 1)


# (TXN_NO, card_no, month, home_fps, COMMODITY_CODE, qty text)
LINES = [
    (1, "001", month(2025, 1), "10", 41, "10"),
    (1, "001", month(2025, 1), "10", 43, "25"),
    (2, "001", month(2025, 2), "10", 41, "20"),
    (3, "001", month(2025, 4), "20", 41, "30"),
    (4, "001", month(2025, 5), "20", 41, "25"),
    (5, "002", month(2025, 2), "10", 41, "15"),
    (6, "002", month(2025, 4), "10", 41, "bad"),
    (7, "003", month(2025, 5), "30", 45, "5"),
]
CARDS = [("001", "A", "4"), ("002", "PH", "2"), ("004", "A", "4"), ("005", "PH", "7"), ("006", "S", "1")]
MEMBERS = [
    ("001", "17", "Female"), ("001", "18", "Male"), ("001", "60", "Female"), ("001", "61", "Male"),
    ("002", "40", "female"), ("002", None, "Female"),
]
FORECAST = [("001", 30.0), ("002", 10.0), ("003", 5.0), ("009", 5.0)]


def raw_lines(spark, rows=LINES):
    data = [
        (t, c, 1, "Member", m + dt.timedelta(days=3, hours=10), shop, "X", m, code, q)
        for t, c, m, shop, code, q in rows
    ]
    return spark.createDataFrame(data, struct_type("ration_txn"))


def raw_cards(spark, rows=CARDS):
    return spark.createDataFrame([(c, "Head", "shop", t, n) for c, t, n in rows], struct_type("ration_cards"))


def raw_members(spark, rows=MEMBERS):
    data = [(c, f"Person {i}", i + 1, age, g, "Self", 1000 + i) for i, (c, age, g) in enumerate(rows)]
    return spark.createDataFrame(data, struct_type("card_members"))


def forecast(spark, rows=FORECAST, month_label="2025-06"):
    return spark.createDataFrame([(c, q, month_label) for c, q in rows],
                                 "card_no string, predicted_qty_kg double, prediction_month string")
