"""Bottom-up forecast report: master table, five views, pivot, top-k and reconciliation.

Every view derives from one master table (one row per forecast row and card type), so all breakdowns sum to
the same grand total.  The views are aggregates whose size follows the number of shops, not the number of cards;
the one-row totals they are compared with are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.codes import DEFAULT_CARD_TYPE, REPORT_CARD_TYPES, UNKNOWN_SHOP
from demandcast.functions.metrics import close_to
from demandcast.functions.parsing import year_month_label
from demandcast.operators.tasks import small_tasks

QTY = "predicted_qty_kg"


class ReconciliationError(AssertionError):
    """A report view does not sum to the grand total."""


def latest_shop(lines: DataFrame) -> DataFrame:
    """Each card's shop on its latest line in allotment order.

    Lines need a card, shop and allotment month.  The greatest ``ALLOTMENT_MONTH`` as stored wins, ties go to
    the greatest ``TXN_NO`` and then the greatest shop text, so the result never depends on row order.
    ``max_by`` aggregates partially on the map side, so a card with very many lines is not a hot spot.
    """
    return (
        lines.where(F.col("card_no").isNotNull() & F.col("home_fps").isNotNull()
                    & F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy("card_no")
        .agg(F.max_by("home_fps", F.struct("ALLOTMENT_MONTH", "TXN_NO", "home_fps")).alias("home_fps"))
    )


def card_type_map(cards: DataFrame) -> DataFrame:
    """Distinct (card_no, CARD_TYPE) pairs as written; a card with two types gives two rows."""
    return cards.select("card_no", "CARD_TYPE").distinct()


def level_mapping(lines: DataFrame, source: Sequence[str] = ("card_no",),
                  target: Sequence[str] = ("home_fps",)) -> DataFrame:
    """Distinct (source keys, target keys) combinations over all lines with every key non-null."""
    cols = list(dict.fromkeys([*source, *target]))
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return lines.where(cond).select(*cols).distinct()


def forecast_master(forecast: DataFrame, cards: DataFrame, lines: DataFrame, unique_cards: bool = False) -> DataFrame:
    """Card forecasts tagged with card type (default PH) and latest shop (default UNKNOWN).

    A card with two distinct types yields two rows, each with the whole forecast, as the per-type views need.
    With ``unique_cards`` a card listed twice in the card table stops the job instead.
    """
    if unique_cards:
        from demandcast.operators.audits import require_unique_cards

        require_unique_cards(cards)
    types = card_type_map(cards)
    shops = latest_shop(lines)
    return (
        forecast.select("card_no", QTY)
        .join(types, "card_no", "left")
        .join(shops, "card_no", "left")
        .select(
            "card_no",
            F.coalesce("CARD_TYPE", F.lit(DEFAULT_CARD_TYPE)).alias("CARD_TYPE"),
            F.coalesce("home_fps", F.lit(UNKNOWN_SHOP)).alias("home_fps"),
            F.col(QTY).cast("double").alias(QTY),
        )
    )


def mapped_cards(master: DataFrame) -> DataFrame:
    """Master rows whose card has a known shop."""
    return master.where(F.col("home_fps") != UNKNOWN_SHOP)


def master_coverage(master: DataFrame) -> DataFrame:
    """Rows and rows with a known shop, per card type plus a total row with a NULL type."""
    return master.rollup("CARD_TYPE").agg(
        F.count(F.lit(1)).alias("num_cards"),
        F.count_if(F.col("home_fps") != UNKNOWN_SHOP).alias("num_with_shop"),
    )


def overall_aggregate(master: DataFrame) -> DataFrame:
    """View 1: total forecast, rows, distinct shops (UNKNOWN is one) and the two averages (0 on no divisor)."""
    agg = master.agg(
        F.coalesce(F.sum(QTY), F.lit(0.0)).alias("total_predicted_qty_kg"),
        F.count(F.lit(1)).alias("total_cards"),
        F.count_distinct("home_fps").alias("total_fps"),
    )
    return agg.select(
        "total_predicted_qty_kg", "total_cards", "total_fps",
        F.coalesce(F.try_divide("total_predicted_qty_kg", "total_fps"), F.lit(0.0)).alias("avg_per_fps"),
        F.coalesce(F.try_divide("total_predicted_qty_kg", "total_cards"), F.lit(0.0)).alias("avg_per_card"),
    )


# Names of the view-1 metrics in their saved long form, in saved order.
OVERALL_METRIC_NAMES = [
    ("Total Predicted Quantity (kg)", "total_predicted_qty_kg"),
    ("Total Cards", "total_cards"),
    ("Total FPS Shops", "total_fps"),
    ("Average per FPS (kg)", "avg_per_fps"),
    ("Average per Card (kg)", "avg_per_card"),
]


def overall_metrics_long(overall: DataFrame) -> DataFrame:
    """View 1 as five (metric, value) rows, every value a double."""
    return overall.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
            for name, col in OVERALL_METRIC_NAMES
        ]))
    )


def card_type_breakdown(master: DataFrame) -> DataFrame:
    """View 2: per card type the total, rows, mean per row and share of the grand total; largest first."""
    per_type = master.groupBy("CARD_TYPE").agg(
        F.sum(QTY).alias("total_qty_kg"),
        F.count(F.lit(1)).alias("num_cards"),
        F.avg(QTY).alias("avg_per_card"),
    )
    # The grand total is the sum of the few per-type totals, so the master is aggregated once.
    grand = F.broadcast(per_type.agg(F.sum("total_qty_kg").alias("_grand")))
    return (
        per_type.crossJoin(grand)
        .select(
            "CARD_TYPE", "total_qty_kg", "num_cards", "avg_per_card",
            F.when(F.col("_grand") != 0, F.col("total_qty_kg") * 100.0 / F.col("_grand")).alias("share_pct"),
        )
        .orderBy(F.desc("total_qty_kg"), F.asc("CARD_TYPE"))
    )


def shop_breakdown(master: DataFrame) -> DataFrame:
    """View 3: per shop (UNKNOWN included) total, rows and mean per row; largest first, ties by shop."""
    return (
        master.groupBy("home_fps")
        .agg(F.sum(QTY).alias("total_qty_kg"), F.count(F.lit(1)).alias("num_cards"),
             F.avg(QTY).alias("avg_per_card"))
        .orderBy(F.desc("total_qty_kg"), F.asc("home_fps"))
    )


def shop_type_breakdown(master: DataFrame) -> DataFrame:
    """View 4, long form: total and rows per observed (shop, type); shop ascending, then total descending."""
    return (
        master.groupBy("home_fps", "CARD_TYPE")
        .agg(F.sum(QTY).alias("total_qty_kg"), F.count(F.lit(1)).alias("num_cards"))
        .orderBy(F.asc("home_fps"), F.desc("total_qty_kg"), F.asc("CARD_TYPE"))
    )


def shop_type_pivot(master: DataFrame, types: Sequence[str] = REPORT_CARD_TYPES) -> DataFrame:
    """Shops by card-type columns (zero when absent), ``FPS_Total`` over those columns and a TOTAL row.

    Types outside ``types`` appear in no column and so in no total.  The pivot values are given, so Spark plans
    one aggregation without first collecting the distinct types.
    """
    types = list(types)
    pivot = (
        master.groupBy("home_fps").pivot("CARD_TYPE", types).agg(F.sum(QTY))
        .fillna(0.0, subset=types)
    )
    total = sum((F.col(t) for t in types), F.lit(0.0))
    shops = pivot.select("home_fps", *[F.col(t).cast("double").alias(t) for t in types],
                         total.alias("FPS_Total"))
    total_row = shops.agg(*[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in types + ["FPS_Total"]]).select(
        F.lit("TOTAL").alias("home_fps"), *types, "FPS_Total"
    )
    return shops.unionByName(total_row)


def reconcile_totals(master: DataFrame, strict: bool = False) -> DataFrame:
    """Do the card-type, shop and shop x type views each sum to the grand total?

    Four rows (grand_total, card_type_sum, fps_sum, fps_cardtype_sum) with value, a per-row flag and the
    overall flag.  With ``strict`` the check is evaluated at once and a mismatch raises.
    """
    checks = [
        ("grand_total", master.agg(F.sum(QTY).alias("value"))),
        ("card_type_sum", card_type_breakdown(master).agg(F.sum("total_qty_kg").alias("value"))),
        ("fps_sum", shop_breakdown(master).agg(F.sum("total_qty_kg").alias("value"))),
        ("fps_cardtype_sum", shop_type_breakdown(master).agg(F.sum("total_qty_kg").alias("value"))),
    ]
    stacked = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.coalesce("value", F.lit(0.0)).alias("value"))
        stacked = row if stacked is None else stacked.unionByName(row)
    grand = F.broadcast(checks[0][1].select(F.coalesce("value", F.lit(0.0)).alias("_grand")))
    flagged = stacked.crossJoin(grand).withColumn("matches", close_to(F.col("value"), F.col("_grand")))
    overall = F.broadcast(flagged.agg(F.bool_and("matches").alias("all_match")))
    out = flagged.crossJoin(overall).select("check", "value", "matches", "all_match")
    if strict:
        bad = [r["check"] for r in out.collect() if not r["matches"]]
        if bad:
            raise ReconciliationError(f"views do not sum to the grand total: {bad}")
    return out


def reconcile_card_types(pivot: DataFrame, breakdown: DataFrame,
                         types: Sequence[str] = REPORT_CARD_TYPES) -> DataFrame:
    """Per listed type: the pivot column's total over shop rows against view 2's total for that type."""
    types = list(types)
    shops = pivot.where(F.col("home_fps") != "TOTAL")
    col_totals = shops.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("CARD_TYPE"), F.col(t).cast("double").alias("v")) for t in types
    ]))).groupBy("CARD_TYPE").agg(F.sum("v").alias("pivot_total"))
    view2 = breakdown.select("CARD_TYPE", F.col("total_qty_kg").alias("view2_total"))
    return (
        col_totals.join(view2, "CARD_TYPE", "left")
        .select("CARD_TYPE", "pivot_total", F.coalesce("view2_total", F.lit(0.0)).alias("view2_total"))
        .withColumn("matches", close_to(F.col("pivot_total"), F.col("view2_total")))
    )


def monthly_history(lines: DataFrame) -> DataFrame:
    """View 5: per observed allotment month quantity, distinct visits, distinct cards and mean per card.

    ``lines`` are typed lines.  Lines without a card still add quantity; the mean divides by the distinct
    cards.  The distinct counts plan as a two-stage aggregation keyed by (month, id) first, so a month holding
    most lines is spread over many tasks.
    """
    return (
        small_tasks(lines, "TXN_NO", "card_no").where(F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy(year_month_label("ALLOTMENT_MONTH").alias("allotment_yearmonth"))
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty_kg"),
            F.count_distinct("TXN_NO").alias("num_transactions"),
            F.count_distinct("card_no").alias("num_cards"),
        )
        .withColumn("avg_per_card", F.try_divide(F.col("total_qty_kg"), F.col("num_cards")).cast("double"))
        .orderBy("allotment_yearmonth")
    )


def history_with_forecast(history: DataFrame, overall: DataFrame, prediction_month: DataFrame) -> DataFrame:
    """View 5 tagged Historical plus one FORECAST row from view 1 (``prediction_month`` is a one-row frame)."""
    hist = history.select("allotment_yearmonth", "total_qty_kg", "num_transactions", "num_cards",
                          "avg_per_card", F.lit("Historical").alias("status"))
    fc = overall.crossJoin(F.broadcast(prediction_month)).select(
        F.col("prediction_month").alias("allotment_yearmonth"),
        F.col("total_predicted_qty_kg").alias("total_qty_kg"),
        F.lit(None).cast("bigint").alias("num_transactions"),
        F.col("total_cards").alias("num_cards"),
        F.col("avg_per_card"),
        F.lit("FORECAST").alias("status"),
    )
    return hist.unionByName(fc)


def top_shops_with_remainder(breakdown: DataFrame, k: int = 20) -> DataFrame:
    """The k largest shops (ties by shop), then one row (rank k+1, no shop) summing all the others.

    The top k come from a distributed top-k sort; the remainder is the breakdown minus those k shops (an
    anti-join against k rows, a broadcast of proven size), summed in one aggregation.
    """
    top = top_k(breakdown, k, [F.desc("total_qty_kg"), F.asc("home_fps")],
                ["home_fps", "total_qty_kg", "num_cards", "avg_per_card"])
    rest = (
        breakdown.join(F.broadcast(top.select("home_fps")), "home_fps", "left_anti")
        .agg(F.sum("total_qty_kg").alias("total_qty_kg"), F.sum("num_cards").alias("num_cards"),
             F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(F.lit(k + 1).cast("int").alias("rank"), F.lit(None).cast("string").alias("home_fps"),
                "total_qty_kg", F.col("num_cards").cast("bigint"), F.lit(None).cast("double").alias("avg_per_card"))
    )
    return top.unionByName(rest)


def top_k(df: DataFrame, k: int, order, columns: Sequence[str]) -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k; a top-k sort (no full shuffle of all rows)."""
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_forecasts(forecast: DataFrame, k: int = 10) -> DataFrame:
    """The k cards with the largest forecast, ties by card number."""
    return top_k(forecast, k, [F.desc(QTY), F.asc("card_no")], ["card_no", QTY])


def top_pivot_shops(pivot: DataFrame, k: int = 15, types: Sequence[str] = REPORT_CARD_TYPES) -> DataFrame:
    """The k shop rows of the pivot with the largest ``FPS_Total`` (TOTAL row excluded), ties by shop."""
    shops = pivot.where(F.col("home_fps") != "TOTAL")
    return top_k(shops, k, [F.desc("FPS_Total"), F.asc("home_fps")], ["home_fps", *types, "FPS_Total"])


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Entities, total, mean and (least) month of a forecast, one row."""
    return forecast.agg(
        F.count(F.lit(1)).alias("num_entities"),
        F.sum(QTY).alias("total_qty_kg"),
        F.avg(QTY).alias("mean_qty_kg"),
        F.min("prediction_month").alias("prediction_month"),
    )


def rollup_forecast(forecast: DataFrame, lines: DataFrame, source: Sequence[str] = ("card_no",),
                    target: Sequence[str] = ("home_fps",), mapping: str = "latest") -> DataFrame:
    """Move a forecast to another level, summing ``predicted_qty_kg`` and counting entities.

    ``mapping='all'`` credits each source entity's whole forecast to every target it ever used (totals may
    grow; unmapped entities drop out).  ``mapping='latest'`` sends each card to its latest
    shop or UNKNOWN, conserving the total.  The same level returns the forecast's sums per key.
    """
    source, target = list(source), list(target)
    if source == target:
        return forecast.groupBy(*target).agg(F.sum(QTY).alias(QTY), F.count(F.lit(1)).alias("num_entities"))
    if mapping == "all":
        links = level_mapping(lines, source, target)
        joined = forecast.select(*source, QTY).join(links, source, "inner")
    elif mapping == "latest":
        if source != ["card_no"] or target != ["home_fps"]:
            raise ValueError("mapping='latest' moves card forecasts to shops only")
        joined = (forecast.select("card_no", QTY).join(latest_shop(lines), "card_no", "left")
                  .withColumn("home_fps", F.coalesce("home_fps", F.lit(UNKNOWN_SHOP))))
    else:
        raise ValueError(f"unknown mapping {mapping!r}; use 'all' or 'latest'")
    return joined.groupBy(*target).agg(F.sum(QTY).alias(QTY), F.count(F.lit(1)).alias("num_entities"))


def card_type_labels(cards: DataFrame, labels: DataFrame) -> DataFrame:
    """Display name of each card type of the card table, falling back to the code itself."""
    names = labels.where(F.col("kind") == "card_type").select(F.col("code").alias("CARD_TYPE"), "label")
    types = cards.select("CARD_TYPE").distinct()
    return types.join(names, types["CARD_TYPE"].eqNullSafe(names["CARD_TYPE"]) & names["CARD_TYPE"].isNotNull(),
                      "left").select(types["CARD_TYPE"], F.coalesce(names["label"], types["CARD_TYPE"]).alias("label"))
