"""Properties of the panel and its features over generated line sets (all values made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_number
from demandcast.operators import features, panel
from demandcast.sources.ingest import typed_transactions
from demandcast.sources.tables import struct_type

CARDS = ["001", "01", "1", " 001", None]
MONTHS = [dt.datetime(2024, m, d) for m in range(1, 9) for d in (1, 15)] + [None]
QTYS = ["5", "12.00", " 3 ", "NA", "", "-", "1O.00", "-2", None, "0"]

line = st.tuples(st.integers(1, 40), st.sampled_from(CARDS), st.sampled_from(MONTHS), st.sampled_from(QTYS),
                 st.sampled_from([41, 43, 45]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def raw(spark, rows):
    data = [(t, c, 1, "Made Up", m, "10", "PH", m, code, q) for t, c, m, q, code in rows]
    return spark.createDataFrame(data, struct_type("ration_txn"))


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_panel_is_dense_and_keeps_the_total(spark, rows):
    lines = typed_transactions(raw(spark, rows))
    p = panel.dense_panel(lines, ["card_no"])
    cards = {c for _, c, _, _, _ in rows if c is not None}
    months = {dt.date(m.year, m.month, 1) for _, _, m, _, _ in rows if m is not None}
    n_months = 0 if not months else (max(months).year * 12 + max(months).month) - (
        min(months).year * 12 + min(months).month) + 1
    assert p.count() == len(cards) * n_months
    want = lines.where("card_no IS NOT NULL AND ALLOTMENT_MONTH IS NOT NULL").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0))).first()[0]
    got = p.agg(F.coalesce(F.sum("total_qty"), F.lit(0.0))).first()[0]
    assert abs(got - want) < 1e-9
    assert p.select("card_no", "month").distinct().count() == p.count()


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30))
def test_partitioning_changes_nothing(spark, rows):
    lines = typed_transactions(raw(spark, rows))
    a = panel.dense_panel(lines, ["card_no"])
    b = panel.dense_panel(lines.repartition(3), ["card_no"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30), st.sampled_from(["99", "0", "7.5"]))
def test_features_never_see_the_future(spark, rows, new_qty):
    dated = [r for r in rows if r[2] is not None]
    if not dated:
        return
    last = max(r[2] for r in dated)
    last_month = dt.date(last.year, last.month, 1)
    changed = [(t, c, m, new_qty if (m is not None and dt.date(m.year, m.month, 1) == last_month) else q, code)
               for t, c, m, q, code in rows]

    def feats(rs):
        p = panel.dense_panel(typed_transactions(raw(spark, rs)), ["card_no"], counts=())
        return features.time_features(p, ["card_no"]).select("card_no", "month", *features.TIME_FEATURES)

    a, b = feats(rows), feats(changed)
    # The last month's own features only look back; every feature row is unchanged.
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parse_number_never_returns_nan(spark):
    df = spark.createDataFrame([(q,) for q in ["NaN", "nan", "Infinity", "-inf", "1e400"]], "q string")
    assert df.select(parse_number("q").alias("v")).where(F.isnan("v")).count() == 0
