"""Monthly totals and the gap-free entity x month panel.

An *entity* is any list of key columns of the collection lines: ``["card_no"]``, ``["home_fps"]``,
``["COMMODITY_CODE"]``, ``["home_fps", "COMMODITY_CODE"]`` or ``["card_no", "COMMODITY_CODE"]``.

Plan shape of :func:`dense_panel`, chosen for very large histories:

1. lines -> (keys, month) totals: map-side partial aggregation, one shuffle of pre-aggregated rows;
2. (keys, month) totals -> one row per entity holding a month -> totals map: a second shuffle, by the keys only.
   The map holds at most one entry per month of the range, so a hot entity (a shop with a third of all lines)
   is no bigger than any other after step 1;
3. each entity row is crossed with a **one-row** frame of the global month bounds (a broadcast of proven size)
   and expanded in place to every month of the range.

Only observed entity-months cross the network; the zero-filled rows are generated inside the tasks, and the
result stays hash-partitioned by the keys, so window features over ``partitionBy(keys)`` need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.tasks import small_tasks

MONTH = "month"
# Distinct counts of the panel, with the column that each counts.
COUNTS = {"num_transactions": "TXN_NO", "num_commodities": "COMMODITY_CODE"}


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def monthly_totals(lines: DataFrame, keys: Sequence[str] = ("card_no",)) -> DataFrame:
    """Per entity and allotment month (first of the month): summed quantity, distinct visits and commodities.

    ``lines`` are typed collection lines.  Lines with a null key or month are ignored; NULL quantities add
    nothing and an all-NULL group sums to 0; only observed combinations appear.
    """
    keys = list(keys)
    return (
        small_tasks(lines, *COUNTS.values()).where(_all_not_null(keys + ["allotment_yearmonth"]))
        .groupBy(*keys, F.col("allotment_yearmonth").alias(MONTH))
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"),
            F.count_distinct("TXN_NO").alias("num_transactions"),
            F.count_distinct("COMMODITY_CODE").alias("num_commodities"),
        )
    )


def distinct_entities(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations actually observed on some line with every key non-null."""
    keys = list(keys)
    return lines.where(_all_not_null(keys)).select(*keys).distinct()


def month_bounds(lines: DataFrame) -> DataFrame:
    """One row: least and greatest allotment month over all lines with a month, whatever their entity."""
    return lines.agg(
        F.min("allotment_yearmonth").alias("first_month"),
        F.max("allotment_yearmonth").alias("last_month"),
    )


def panel_months(lines: DataFrame) -> DataFrame:
    """Every month of the global range, one row each (the range holds a handful of rows, never line-sized)."""
    return month_bounds(lines).select(
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias(MONTH)
    )


def dense_panel(lines: DataFrame, keys: Sequence[str] = ("card_no",), counts: Sequence[str] = tuple(COUNTS),
                extra_months: int = 0, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every entity in every month of the global range, missing months filled with zero.

    Entities are the observed non-null key combinations.  Months span all lines with a month, so months before
    an entity's first line count as zero demand.  Rows = entities x months, and ``total_qty`` sums to the
    parsed quantity of all lines with non-null keys and month.

    Columns: keys, ``month``, ``total_qty`` and the chosen ``counts``.  Leave out those that are not needed: each
    distinct count expands the input rows before the shuffle.  ``extra_months`` appends that many zero-filled months after the last
    observed one (rows to be forecast, whose features then end at the last observed month).  ``extra`` names further
    aggregates of an entity's lines in a month, NULL in months without lines.
    """
    keys = list(keys)
    month = F.col("allotment_yearmonth")
    agg = [F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty"), *(F.count_distinct(COUNTS[c]).alias(c) for c in counts)]
    extra = extra or {}
    agg += [column.alias(name) for name, column in extra.items()]
    measures = ["total_qty", *counts, *extra]
    # (keys, month) totals; a NULL month keeps entities whose lines all lack a month.
    counted = small_tasks(lines, *(COUNTS[c] for c in counts)) if counts else lines
    observed = counted.where(_all_not_null(keys)).groupBy(*keys, month.alias(MONTH)).agg(*agg)
    if "card_no" in keys and len(keys) > 1:
        # All entities of a card in one task: household data then joins the far larger panel without moving it again.
        observed = observed.repartition("card_no")
    per_entity = observed.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col(MONTH).isNotNull(), F.struct(F.col(MONTH), F.struct(*measures))))
        ).alias("_history")
    )
    bounds = month_bounds(lines)
    if extra_months:
        bounds = bounds.withColumn("last_month", F.add_months("last_month", extra_months))
    bounds = F.broadcast(bounds)
    zero = {"total_qty": F.lit(0.0)}

    def fill(m: Column) -> Column:
        seen = F.col("_history")[m]
        return F.struct(m.alias(MONTH), *[(seen[c] if c in extra else F.coalesce(seen[c], zero.get(c, F.lit(0).cast("bigint")))).alias(c) for c in measures])

    months = F.sequence(F.col("first_month"), F.col("last_month"), F.expr("INTERVAL 1 MONTH"))
    return per_entity.crossJoin(bounds).select(*keys, F.inline(F.transform(months, fill)))
