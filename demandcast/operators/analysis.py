"""Side analyses: segment statistics, cold start, inactivity, activity transitions, timing, shop history."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from demandcast.functions.metrics import regression_metrics
from demandcast.functions.parsing import month_index, year_month_label
from demandcast.operators.panel import MONTH, month_bounds
from demandcast.operators.report import card_type_map
from demandcast.operators.tasks import small_tasks
from demandcast.sources.storage import ScratchTable

log = logging.getLogger("demandcast.analysis")

QTY = "total_qty"


class EmptySegment(ValueError):
    """Raised when no collection line belongs to the requested card type."""


def segment_transactions(lines: DataFrame, cards: DataFrame, segment: str = "A") -> DataFrame:
    """Lines whose card has type ``segment`` in the card table (exact text); the line's own category is unused.

    A line joins every distinct (card, type) pair of its card, so the filter on the type is pushed below the
    join and only the segment's pairs are shuffled.
    """
    pairs = card_type_map(cards).where(F.col("CARD_TYPE") == segment)
    return lines.join(pairs, "card_no", "inner").select(
        "TXN_NO", "card_no", "ALLOTMENT_MONTH", "COMMODITY_CODE", "qty", "CARD_TYPE"
    )


def segment_card_months(lines: DataFrame, cards: DataFrame, segments: Sequence[str] | None = None,
                        seen: Observation | None = None) -> DataFrame:
    """Per (type, card, ALLOTMENT_MONTH as stored) summed quantity, for cards typed by the card table.

    Once the result has been computed, ``seen`` has the number of ``untyped`` lines.

    Lines are summed per (card, month) before the join, so the join moves card-months rather than lines.  A
    NULL month is kept as its own group (its card still counts among the segment's cards).
    """
    sums = lines.groupBy("card_no", "ALLOTMENT_MONTH").agg(F.sum("qty").alias("_qty"), F.count(F.lit(1)).alias("_lines"))
    typed = sums.join(card_type_map(cards), "card_no", "left")
    if seen is not None:
        typed = typed.observe(seen, F.sum(F.when(F.col("CARD_TYPE").isNull(), F.col("_lines"))).alias("untyped"))
    typed = typed.where(F.col("CARD_TYPE").isNotNull() if segments is None else F.col("CARD_TYPE").isin(*segments))
    return typed.select(
        "CARD_TYPE", "card_no", "ALLOTMENT_MONTH",
        F.when(F.col("ALLOTMENT_MONTH").isNotNull(), F.coalesce("_qty", F.lit(0.0))).alias("monthly_qty"),
    )


def segment_monthly_stats(lines: DataFrame, cards: DataFrame, segment: str = "A") -> DataFrame:
    """Mean, exact median and sample deviation of per-card monthly totals of one card type, and its cards.

    Monthly totals group by ``ALLOTMENT_MONTH`` as stored and are stored once.  The median is exact (the midpoint of the
    two middle values when their number is even) and computed without gathering the values in one task
    (:func:`exact_median`).  An empty segment raises.  Logs how many lines have no card type.
    """
    seen = Observation()
    with ScratchTable(segment_card_months(lines, cards, [segment], seen), "segment_months") as sums:
        log.info("%d lines have no card type", seen.get["untyped"] or 0)
        stats = sums.agg(
            F.avg("monthly_qty").alias("mean_monthly_qty"),
            F.stddev_samp("monthly_qty").alias("std_monthly_qty"),
            F.count_distinct("card_no").alias("num_cards"),
        )
        median = F.broadcast(exact_median(sums, "monthly_qty").select(F.col("median").alias("median_monthly_qty")))
        found = stats.crossJoin(median).select("mean_monthly_qty", "median_monthly_qty", "std_monthly_qty", "num_cards")
        row = found.first()
        if not row.num_cards:
            raise EmptySegment(f"no collection line has card type {segment!r}")
        return lines.sparkSession.createDataFrame([row], found.schema)


def new_cards(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct registered cards that equal no card number of any line, compared exactly."""
    seen = lines.where(F.col("card_no").isNotNull()).select("card_no").distinct()
    return cards.select("card_no").distinct().join(seen, "card_no", "left_anti")


def card_row_totals(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Total quantity of each card with history, per row it has in the card table, and the ``months`` of the range.

    A mean over the gap-free panel is such a total divided by cards times months, so the panel itself is not needed.
    """
    dated = F.when(F.col("allotment_yearmonth").isNotNull(), F.col("qty"))
    totals = lines.where(F.col("card_no").isNotNull()).groupBy("card_no").agg(F.coalesce(F.sum(dated), F.lit(0.0)).alias(QTY))
    months = month_bounds(lines).select((month_index("last_month") - month_index("first_month") + 1).alias("months"))
    return totals.join(cards.select("card_no", "CARD_TYPE", "NO_OF_MEMBERS"), "card_no", "left").crossJoin(F.broadcast(months))


def profile_mean_table(totals: DataFrame) -> DataFrame:
    """Mean monthly quantity and panel rows per observed (card type, household size), zero months included.

    ``totals`` come from :func:`card_row_totals`.
    """
    return (
        totals.where(F.col("CARD_TYPE").isNotNull() & F.col("NO_OF_MEMBERS").isNotNull())
        .groupBy("CARD_TYPE", "NO_OF_MEMBERS")
        .agg((F.sum(QTY) / F.sum("months")).alias("mean_qty"), F.sum("months").cast("bigint").alias("num_rows"))
    )


def cold_start_estimate(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """Demand estimate for each card row of a card without history.

    Tiers: mean monthly quantity of the same (type, size); else of the same type; else of all cards.  A NULL type or size
    matches nothing at its tier.  All three tiers come from one ``rollup`` (one pass, partial aggregation), and the lookup
    tables grow with the number of distinct types and sizes, not with cards; the overall mean is one row.
    """
    fresh = new_cards(cards, lines)
    rows = cards.join(fresh, "card_no", "left_semi").select("card_no", "CARD_TYPE", "NO_OF_MEMBERS")
    means = card_row_totals(lines, cards).rollup("CARD_TYPE", "NO_OF_MEMBERS").agg(
        (F.sum(QTY) / F.sum("months")).alias("_mean"), F.grouping_id().alias("_level"))
    by_profile = means.where((F.col("_level") == 0) & F.col("CARD_TYPE").isNotNull()
                             & F.col("NO_OF_MEMBERS").isNotNull()).select(
        "CARD_TYPE", "NO_OF_MEMBERS", F.col("_mean").alias("_m_profile"))
    by_type = means.where((F.col("_level") == 1) & F.col("CARD_TYPE").isNotNull()).select(
        "CARD_TYPE", F.col("_mean").alias("_m_type"))
    overall = F.broadcast(means.where(F.col("_level") == 3).select(F.col("_mean").alias("_m_all")))
    return (
        rows.join(by_profile, ["CARD_TYPE", "NO_OF_MEMBERS"], "left")
        .join(by_type, "CARD_TYPE", "left")
        .crossJoin(overall)
        .select("card_no", "CARD_TYPE", "NO_OF_MEMBERS",
                F.coalesce("_m_profile", "_m_type", "_m_all").alias("estimated_qty"))
    )


def inactive_cards(panel: DataFrame, threshold: int = 3, bounds: DataFrame | None = None) -> DataFrame:
    """Cards whose last month with positive quantity lies ``threshold`` or more months before the panel end.

    The end month is the panel's last month (from ``bounds``, the one-row month range, when given); cards never
    active are not listed.
    """
    end_month = panel.agg(F.max(MONTH).alias("_end")) if bounds is None else bounds.select(
        F.col("last_month").alias("_end"))
    end = F.broadcast(end_month)
    last = panel.where(F.col(QTY) > 0).groupBy("card_no").agg(F.max(MONTH).alias("last_active_month"))
    return (
        last.crossJoin(end)
        .select("card_no", "last_active_month",
                (month_index("_end") - month_index("last_active_month")).cast("int").alias("months_inactive"))
        .where(F.col("months_inactive") >= threshold)
    )


def card_activity_transitions(panel: DataFrame, keys: Sequence[str] = ("card_no",)) -> DataFrame:
    """Per panel month: cards that are new, continuing, returning or lapsed collectors.

    Activity is ``total_qty > 0``.  The per-card flags come from one window over the panel (partitioned by
    card, already the panel's partitioning); the monthly counts are a partial aggregation over few groups.
    """
    w = Window.partitionBy(*keys).orderBy(MONTH)
    active = F.col(QTY) > 0
    prev = F.coalesce(F.lag(active.cast("int"), 1).over(w), F.lit(0)) == 1
    before = F.coalesce(F.max(active.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) == 1
    flags = panel.select(MONTH, active.alias("_now"), prev.alias("_prev"), before.alias("_ever"))
    return flags.groupBy(MONTH).agg(
        F.count_if(F.col("_now") & ~F.col("_ever")).alias("new_cards"),
        F.count_if(F.col("_now") & F.col("_prev")).alias("continuing_cards"),
        F.count_if(F.col("_now") & ~F.col("_prev") & F.col("_ever")).alias("returning_cards"),
        F.count_if(~F.col("_now") & F.col("_prev")).alias("lapsed_cards"),
    )


def collection_timing(lines: DataFrame) -> DataFrame:
    """Lines, distinct visits and quantity per calendar-month offset of collection from allotment month."""
    offset = (month_index("TXNDATETIME2") - month_index("ALLOTMENT_MONTH")).cast("int")
    return (
        lines.where(F.col("TXNDATETIME2").isNotNull() & F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy(offset.alias("months_offset"))
        .agg(
            F.count(F.lit(1)).alias("num_lines"),
            F.count_distinct("TXN_NO").alias("num_visits"),
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty_kg"),
        )
    )


def shop_month_history(lines: DataFrame) -> DataFrame:
    """Quantity, distinct visits and distinct cards per shop (as written) and allotment month label."""
    return (
        small_tasks(lines, "TXN_NO", "card_no").where(F.col("home_fps").isNotNull() & F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy("home_fps", year_month_label("ALLOTMENT_MONTH").alias("allotment_yearmonth"))
        .agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("total_qty_kg"),
            F.count_distinct("TXN_NO").alias("num_transactions"),
            F.count_distinct("card_no").alias("num_cards"),
        )
    )


def forecast_vs_actual(saved: DataFrame, panel: DataFrame, level: str = "card",
                       month_table: DataFrame | None = None) -> DataFrame:
    """Accuracy of each saved card-level run whose month lies within the panel, against actual card totals.

    A forecast row whose card is not in the panel has actual 0.  ``month_table`` (one row per panel month, from
    :func:`demandcast.operators.panel.panel_months`) spares a second pass over the panel.
    """
    months = panel.select(year_month_label(MONTH).alias("prediction_month")).distinct() if month_table is None \
        else month_table.select(year_month_label(MONTH).alias("prediction_month"))
    runs = saved.where(F.col("level") == level).join(F.broadcast(months), "prediction_month", "left_semi")
    actual = panel.select("card_no", year_month_label(MONTH).alias("prediction_month"), F.col(QTY).alias("_act"))
    scored = runs.join(actual, ["card_no", "prediction_month"], "left").select(
        "run_id", "prediction_month", F.coalesce("_act", F.lit(0.0)).alias("actual"),
        F.col("predicted_qty_kg").alias("prediction"),
    )
    metrics = regression_metrics(scored, group_cols=("run_id", "prediction_month"))
    counts = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("num_cards"))
    return metrics.join(counts, "run_id").select("run_id", "prediction_month", "num_cards", "MAE", "RMSE",
                                                  "MAPE", "R2")


def last_row_baselines(lines: DataFrame) -> DataFrame:
    """Both naive baselines as the last panel month's row has them: the month before it and the mean of the three
    months before it.

    Only those months count, so one conditional sum per card replaces the panel.  Cards whose lines all lie
    elsewhere get 0, as do negative results.
    """
    ago = month_index("last_month") - month_index("allotment_yearmonth")
    rows = lines.where(F.col("card_no").isNotNull()).crossJoin(F.broadcast(month_bounds(lines)))
    sums = rows.groupBy("card_no").agg(
        F.sum(F.when(ago == 1, F.col("qty"))).alias("last_value"),
        F.sum(F.when(ago.between(1, 3), F.col("qty"))).alias("recent"),
        F.max(F.least(F.lit(3), month_index("last_month") - month_index("first_month"))).alias("months"),
        F.max("last_month").alias("last_month"),
    ).withColumn("rolling_mean", F.try_divide("recent", "months"))
    return sums.select(
        "card_no",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("method"),
                     F.greatest(F.coalesce(F.col(m), F.lit(0.0)), F.lit(0.0)).alias("predicted_qty_kg"))
            for m in ("last_value", "rolling_mean")
        ])),
        year_month_label(F.add_months("last_month", 1)).alias("prediction_month"),
    )


def next_month_baselines(panel: DataFrame, keys: Sequence[str] = ("card_no",),
                         bounds: DataFrame | None = None) -> DataFrame:
    """Naive forecasts for the month after the panel, from the last observed months.

    ``last_value`` is the entity's quantity in the last panel month; ``rolling_mean`` the mean of its last three
    panel months (zeros included).  Negatives become 0.
    """
    keys = list(keys)
    end = panel.agg(F.max(MONTH).alias("_end")) if bounds is None else bounds.select(
        F.col("last_month").alias("_end"))
    recent = panel.crossJoin(F.broadcast(end)).where(F.col(MONTH) > F.add_months("_end", -3))
    per = recent.groupBy(*keys).agg(
        F.max_by(QTY, MONTH).alias("last_value"),
        F.avg(QTY).alias("rolling_mean"),
        F.max("_end").alias("_end"),
    )
    return per.select(
        *keys,
        F.inline(F.array(
            F.struct(F.lit("last_value").alias("method"), F.greatest("last_value", F.lit(0.0)).alias("predicted_qty_kg")),
            F.struct(F.lit("rolling_mean").alias("method"), F.greatest("rolling_mean", F.lit(0.0)).alias("predicted_qty_kg")),
        )),
        year_month_label(F.add_months("_end", 1)).alias("prediction_month"),
    )


def shop_switching(lines: DataFrame) -> DataFrame:
    """Per allotment month: cards that collected, and those whose shop differs from their previous month's.

    Stock plans rest on each card's latest shop; the share that moves on tells how far they can drift.  A card's
    shop in a month is that of its line with the greatest visit number; ``12345.0`` is the shop ``12345``.  The
    previous month is the last one in which the card collected, however long ago.
    """
    shop = F.regexp_replace("home_fps", r"\.0$", "")
    per_month = (
        lines.where(F.col("card_no").isNotNull() & F.col("home_fps").isNotNull()
                    & F.col("ALLOTMENT_MONTH").isNotNull())
        .groupBy("card_no", year_month_label("ALLOTMENT_MONTH").alias("allotment_yearmonth"))
        .agg(F.max(F.struct("TXN_NO", shop.alias("shop"))).getField("shop").alias("shop"))
    )
    before = F.lag("shop").over(Window.partitionBy("card_no").orderBy("allotment_yearmonth"))
    return per_month.withColumn("before", before).groupBy("allotment_yearmonth").agg(
        F.count(F.lit(1)).alias("num_cards"),
        F.count_if(F.col("shop") != F.col("before")).alias("moved_cards"),
    )


# Number of value buckets of the distributed exact median; the final ordered scan covers about 2/MEDIAN_BUCKETS
# of the distinct values.
MEDIAN_BUCKETS = 1000


def exact_median(df: DataFrame, column: str, buckets: int = MEDIAN_BUCKETS) -> DataFrame:
    """One row, ``median``: the exact median of a column (midpoint of the two middle values when even).

    The median is evaluated at once (a scalar) over a persisted table of value counts, which is then released.

    No task sees all values: values are counted per distinct value, split into ``buckets`` ranges by a quantile
    sketch of the distinct values, and counted per range (at most ``buckets`` + 1 rows, whose running totals give
    each range's first rank).  Only the one or two ranges holding the middle ranks are then ordered, partitioned
    by range.  A value repeated on a third of all rows is one row of the value counts.
    """
    spark = df.sparkSession
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("_v"))
    counts = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        median = _median_from_counts(counts, buckets)
    finally:
        counts.unpersist()
    return spark.createDataFrame([(median,)], "median double")


def _median_from_counts(counts: DataFrame, buckets: int) -> float | None:
    """The median from a (value ``_v``, count ``_c``) table; see :func:`exact_median`."""
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.agg(F.percentile_approx("_v", probs, 10 * buckets).alias("_edges")).first()["_edges"]
    if edges is None:
        return None
    # At most buckets - 1 sketch edges reach the driver; values find their range by binary search in the JVM.
    splits = [float("-inf")] + sorted(set(edges)) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_v", outputCol="_r", handleInvalid="keep").transform(counts)
    per_range = ranged.groupBy("_r").agg(F.sum("_c").alias("_rc"))
    # At most buckets + 1 rows: an unpartitioned running total is bounded.
    starts = per_range.withColumn(
        "_start", F.coalesce(F.sum("_rc").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    total = per_range.agg(F.sum("_rc").alias("_n"))
    ranks = total.select(F.floor((F.col("_n") - 1) / 2).alias("_lo"), F.floor(F.col("_n") / 2).alias("_hi"))
    wanted = starts.crossJoin(ranks).where(
        ((F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_start") + F.col("_rc")))
        | ((F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_start") + F.col("_rc"))))
    inside = ranged.join(F.broadcast(wanted.select("_r", "_start", "_lo", "_hi")), "_r")
    w = Window.partitionBy("_r").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ends = inside.withColumn("_end", F.col("_start") + F.sum("_c").over(w))
    # A value covers ranks [_end - _c, _end).
    def covers(rank: str):
        return (F.col("_end") - F.col("_c") <= F.col(rank)) & (F.col(rank) < F.col("_end"))

    picked = ends.agg(F.max(F.when(covers("_lo"), F.col("_v"))).alias("_a"),
                      F.max(F.when(covers("_hi"), F.col("_v"))).alias("_b"))
    return picked.select(((F.col("_a") + F.col("_b")) / 2).alias("median")).first()["median"]
