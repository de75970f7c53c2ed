"""Model features of every card, kept current while collection lines arrive.

Stored is one row per card and month from the card's first month on: its quantity, those of the six months before, and
its running counts.  That is all the features need, so a batch goes on from the last month that it leaves unchanged: it
reads the rows of that month and the lines of later ones, and writes those later months anew, for each card bucket.  A
late line thereby corrects its month and all that follow.  Rows from before a card's first month are all zero and are
made when the table is read, as is everything that depends on where the whole history starts.

Every write follows from the stored lines and from months that the batch doesn't touch.  A batch that runs again after a
stop therefore writes the same rows, and each line counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.parsing import month_index
from demandcast.operators.features import MODEL_LAGS, MONTH, QTY, ROLLING_WINDOWS, TIME_FEATURES, calendar_columns
from demandcast.operators.tasks import small_tasks
from demandcast.streaming.lines import DEFAULT_BUCKETS, LineTable
from demandcast.streaming.monthly import maintain_stream

# Months that a row looks back on, oldest first in ``recent``.
REACH = max(*MODEL_LAGS, *ROLLING_WINDOWS)
STATE = ("card_no string, total_qty double, recent array<double>, active_before bigint, qty_before double, "
         "is_first boolean, month date, bucket int")
RANGES = "first_month date, last_month date, batch_id bigint"


def _no_months() -> Column:
    return F.array_repeat(F.lit(0.0), REACH)


def _next_month(month: dt.date, step: int = 1) -> dt.date:
    index = month.year * 12 + month.month - 1 + step
    return dt.date(index // 12, index % 12 + 1, 1)


class CardFeaturesTable:
    """The stored table (see module docstring), partitioned by month and card bucket."""

    def __init__(self, path: str, lines: LineTable):
        self.lines = lines
        self.state_path, self.ranges_path = f"{path}/state", f"{path}/ranges"

    def _state(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STATE).parquet(self.state_path)

    def _range(self, spark: SparkSession, before: int | None = None) -> tuple[dt.date, dt.date] | None:
        """First and last month of all lines up to the latest batch, or to the latest one ``before`` another."""
        if before == 0:
            return None
        ranges = spark.read.schema(RANGES).parquet(self.ranges_path)
        ranges = ranges if before is None else ranges.where(F.col("batch_id") < before)
        row = ranges.where("last_month is not null").orderBy(F.desc("batch_id")).first()
        return row and (row.first_month, row.last_month)

    def refresh(self, spark: SparkSession, typed_batch: DataFrame, batch_id: int) -> None:
        """Bring the months that the batch's lines change, and months new to all cards, up to date."""
        lines = self.lines.read(spark).where(F.col("batch_id") <= batch_id)
        bounds = lines.agg(F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month"))
        first, last = bounds.first()
        earlier = self._range(spark, batch_id)
        if last is not None:
            new_from = _next_month(earlier[1]) if earlier else first
            touched = dict(typed_batch.where("month is not null").groupBy("bucket").agg(F.min(MONTH)).collect())
            stale = {b: min(touched.get(b, last), new_from) for b in range(self.lines.buckets) if b in touched or new_from <= last}
            if stale:
                self._rewrite(spark, lines, stale, last, has_state=earlier is not None)
        bounds = spark.createDataFrame([(first, last)], "first_month date, last_month date")
        bounds.coalesce(1).write.mode("overwrite").parquet(f"{self.ranges_path}/batch_id={batch_id}")

    def _rewrite(self, spark: SparkSession, lines: DataFrame, stale: dict[int, dt.date], last: dt.date, has_state: bool) -> None:
        """Write all months from ``stale[bucket]`` to ``last`` anew; at most one date per bucket passes the driver."""
        since = F.broadcast(spark.createDataFrame(list(stale.items()), "bucket int, since date"))
        buckets = F.col("bucket").isin(list(stale))
        changed = lines.where(buckets & (F.col(MONTH) >= F.lit(min(stale.values()))) & F.col("card_no").isNotNull())
        sums = small_tasks(changed, "card_no").join(since, "bucket").where("month >= since").groupBy("bucket", "card_no", MONTH).agg(
            F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"))
        cards = sums.groupBy("bucket", "card_no").agg(F.map_from_entries(F.collect_list(F.struct(MONTH, "qty"))).alias("sums"))
        if has_state:
            before = [_next_month(month, -1) for month in set(stale.values())]
            known = self._state(spark).where(buckets & F.col(MONTH).isin(before)).join(since, "bucket").where("month = add_months(since, -1)")
        else:
            known = spark.createDataFrame([], STATE)
        known = known.select(
            "bucket", "card_no", F.concat(F.slice("recent", 2, REACH - 1), F.array(QTY)).alias("recent"),
            (F.col("active_before") + (F.col(QTY) > 0).cast("int")).alias("active"), (F.col("qty_before") + F.col(QTY)).alias("so_far"))
        rows = known.join(cards, ["bucket", "card_no"], "full").join(since, "bucket")

        is_new = F.col("recent").isNull()
        months = F.sequence(F.when(is_new, F.array_min(F.map_keys("sums"))).otherwise(F.col("since")), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        rows = rows.withColumns({"is_new": is_new, "months": months, "recent": F.coalesce("recent", _no_months())})
        values = F.transform("months", lambda m: F.coalesce(F.col("sums")[m], F.lit(0.0)))
        rows = rows.withColumn("values", F.concat("recent", values)).select(
            "bucket", "card_no", "is_new", "active", "so_far", "values", F.posexplode("months").alias("at", MONTH))
        quantity = F.element_at("values", F.col("at") + REACH + 1)
        past = Window.partitionBy("bucket", "card_no").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(QTY, quantity).select(
            "card_no", QTY, F.slice("values", F.col("at") + 1, F.lit(REACH)).alias("recent"),
            (F.coalesce("active", F.lit(0)) + F.coalesce(F.count_if(F.col(QTY) > 0).over(past), F.lit(0))).alias("active_before"),
            (F.coalesce("so_far", F.lit(0.0)) + F.coalesce(F.sum(QTY).over(past), F.lit(0.0))).alias("qty_before"),
            (F.col("is_new") & (F.col("at") == 0)).alias("is_first"), MONTH, "bucket")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH, "bucket").parquet(self.state_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Keys, quantity and the time features of every card in every month of the history.

        Reading adds no shuffle for cards with dated lines: a card's first row also brings the zero months before it.
        """
        whole = self._range(spark)
        if whole is None:
            return _features(spark.createDataFrame([], STATE), F.current_date())
        first, last = map(F.lit, whole)
        state, step = self._state(spark), F.expr("INTERVAL 1 MONTH")
        months = F.when(F.col("is_first"), F.sequence(first, F.col("own"), step)).otherwise(F.array("own"))
        rows = state.withColumnRenamed(MONTH, "own").withColumn(MONTH, F.explode(months))
        zero = {QTY: F.lit(0.0), "recent": _no_months(), "active_before": F.lit(0), "qty_before": F.lit(0.0)}
        rows = rows.select("card_no", MONTH, *(F.when(F.col(MONTH) == F.col("own"), F.col(c)).otherwise(v).alias(c) for c, v in zero.items()))
        undated = self.lines.read(spark).where("month is null and card_no is not null").select("card_no").distinct()
        undated = undated.join(state.where("is_first").select("card_no"), "card_no", "left_anti")
        undated = undated.select("card_no", F.explode(F.sequence(first, last, step)).alias(MONTH), *(v.alias(c) for c, v in zero.items()))
        return _features(rows.unionByName(undated), first)


def _features(rows: DataFrame, first: Column) -> DataFrame:
    """The time features of stored rows, given the first month of the whole history."""
    position = (month_index(MONTH) - month_index(first)).cast("int")

    def last(n: int) -> Column:
        """The values of the previous ``n`` months that the history has."""
        seen = F.least(F.lit(n), position)
        return F.slice("recent", REACH + 1 - seen, seen)

    def mean(n: int) -> Column:
        return F.try_divide(F.aggregate(last(n), F.lit(0.0), lambda a, x: a + x), F.size(last(n)))

    def deviation(n: int) -> Column:
        squares = F.aggregate(last(n), F.lit(0.0), lambda a, x: a + (x - F.col(f"rolling_mean_{n}m")) ** 2)
        return F.when(F.size(last(n)) > 1, F.sqrt(squares / (F.size(last(n)) - 1)))

    rows = rows.withColumns({f"lag_{n}": F.when(position >= n, F.element_at("recent", -n)) for n in MODEL_LAGS})
    rows = rows.withColumns({f"rolling_mean_{n}m": mean(n) for n in ROLLING_WINDOWS})
    rows = rows.withColumns({f"rolling_std_{n}m": deviation(n) for n in ROLLING_WINDOWS})
    rows = rows.select("*", *calendar_columns(), F.col("active_before").cast("bigint").alias("cumulative_active_months"),
                       F.try_divide("qty_before", position).alias("cumulative_avg_qty"), position.alias("months_since_start"),
                       (F.col("active_before") / (position + 1)).alias("activity_rate"))
    return rows.select("card_no", MONTH, QTY, *TIME_FEATURES)


def card_features_stream(spark: SparkSession, source: str, root: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, **kw):
    """Start the stream over ``source``; returns the running query and its table."""
    lines = LineTable(f"{root}/lines", buckets)
    table = CardFeaturesTable(f"{root}/card_features", lines)
    return maintain_stream(spark, source, lines.path, [table], checkpoint, **kw), table
