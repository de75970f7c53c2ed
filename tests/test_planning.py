"""Repaired ids and the plans that rest on them, on hand-worked rows made up for the tests."""

import datetime as dt

import pytest
from demandcast.operators.analysis import shop_switching
from tests.fixture import forecast, month, raw_cards, raw_lines

LINES = [
    (1, "001", month(2025, 1), "10", 41, "10"),
    (2, " 01", month(2025, 2), "10.0", 43, "30"),
    (2, " 01", month(2025, 2), "10.0", 43, "30"),
    (3, "1", month(2025, 4), "20", 41, "0"),
    (4, "22", month(2025, 4), "20", 41, "5"),
    (5, "22", None, "20", 41, "5"),
    (6, " ", month(2025, 4), "20", 41, "7"),
    (7, None, month(2025, 4), None, 41, "8"),
    (8, "33", month(2025, 3), None, 45, "bad"),
]


@pytest.fixture(scope="module")
def raw(spark):
    day = dt.timedelta(days=3)
    rows = [(t, c, 1, "Member", (m or month(2025, 4)) + day, shop, "X", m, code, q) for t, c, m, shop, code, q in LINES]
    return spark.createDataFrame(rows, raw_lines(spark, []).schema)


def test_switching_compares_a_card_with_its_previous_month(spark):
    rows = [
        (1, "a", month(2025, 1), "10", 41, "1"), (2, "a", month(2025, 2), "10.0", 41, "1"),
        (3, "a", month(2025, 4), "20", 41, "1"), (4, "b", month(2025, 4), "30", 41, "1"),
    ]
    found = {tuple(r) for r in shop_switching(raw_lines(spark, rows)).collect()}
    assert found == {("2025-01", 1, 0), ("2025-02", 1, 0), ("2025-04", 2, 1)}
