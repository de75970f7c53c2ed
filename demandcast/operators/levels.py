"""Forecasts moved to other entity keys, and forecasts of several levels made to agree."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.metrics import clip_at_zero
from demandcast.functions.parsing import clean_key, shop_id
from demandcast.operators.planning import forecast_by_shop
from demandcast.sources.forecast_store import NoForecastRun, latest_run
from demandcast.sources.storage import ScratchTable, kept

log = logging.getLogger("demandcast.levels")

QTY = "predicted_qty_kg"
# Kilograms added to every shop and commodity, so that no pair is impossible.
LEAST_START = 1.0
# Share by which the total of a commodity may still be off, and the rounds after which fitting gives up.
TOLERANCE, ROUNDS = 1e-9, 1000


def split_forecast(forecast: DataFrame, keys: Sequence[str], lines: DataFrame, target: Sequence[str]) -> DataFrame:
    """Move a forecast to the ``target`` columns of the lines, split as each entity has collected so far.

    Entities are compared as written, text among the targets by its clean spelling.  Only lines with a positive quantity
    and every target count; an entity without any keeps its forecast in the row whose targets are all NULL, so the total
    is conserved.  ``num_entities`` counts the forecast rows with a share.
    """
    keys, target = list(keys), list(target)
    count = F.count(F.lit(1)).alias("num_entities")
    if target == keys:
        return forecast.groupBy(*keys).agg(F.sum(QTY).alias(QTY), count)
    kinds = dict(lines.dtypes)
    own = [f"_own_{k}" for k in range(len(keys))]
    wanted = [(clean_key(t) if kinds[t] == "string" else F.col(t)).alias(t) for t in target]
    taken = lines.where("qty > 0").select(*(F.col(k).alias(o) for k, o in zip(keys, own)), *wanted, "qty").dropna()
    taken = taken.groupBy(*own, *target).agg(F.sum("qty").alias("taken"))
    share = F.col("taken") / F.sum("taken").over(Window.partitionBy(*own))
    shares = taken.select(*own, *target, share.alias("share"))
    rows = forecast.select(*(F.col(k).alias(o) for k, o in zip(keys, own)), QTY).join(shares, own, "left")
    return rows.groupBy(*target).agg(F.sum(F.col(QTY) * F.coalesce("share", F.lit(1.0))).alias(QTY), count)


def _newest(saved: DataFrame, level: str, month: str, keys: Sequence[str]) -> DataFrame:
    """Rows with all keys of the level's newest run for a month, negative forecasts as 0."""
    rows = saved.where((F.col("level") == level) & (F.col("prediction_month") == month)).dropna(subset=list(keys))
    newest = F.broadcast(rows.agg(F.max("run_id").alias("run_id")))
    return rows.join(newest, "run_id").select(*keys, clip_at_zero(QTY).alias(QTY))


def reconcile_levels(saved: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """One plan per shop and commodity that agrees with the card, shop and commodity forecasts of a month.

    The newest card forecast, moved to each card's latest shop, gives the shop totals and the grand total; the newest
    commodity forecast of the same month, scaled to the grand total, gives the commodity totals.  Starting from the shop
    x commodity forecast, rows and columns are scaled in turn until both hold.  A shop's factor follows from those of the
    commodities, so only one number per commodity passes the driver in each round.  The plan is written to ``path``.
    """
    cards = latest_run(saved, "card")
    month = cards.agg(F.max("prediction_month")).first()[0]
    cards = cards.withColumn(QTY, clip_at_zero(QTY))
    shops = forecast_by_shop(cards, lines).groupBy("home_fps").agg(F.sum(QTY).alias("total"))
    totals = _newest(saved, "commodity", month, ["COMMODITY_CODE"]).groupBy("COMMODITY_CODE").agg(F.sum(QTY)).collect()
    if not sum(t for _, t in totals) > 0:
        raise NoForecastRun(f"no commodity forecast above 0 for {month}")
    pairs = _newest(saved, "fps_commodity", month, ["home_fps", "COMMODITY_CODE"])
    pairs = pairs.groupBy(shop_id("home_fps").alias("home_fps")).pivot("COMMODITY_CODE", [c for c, _ in totals]).agg(F.sum(QTY))
    names = [f"start_{k}" for k in range(len(totals))]
    pairs = pairs.toDF("home_fps", *names)
    start = [(F.coalesce(n, F.lit(0.0)) + LEAST_START).alias(n) for n in names]
    with ScratchTable(shops.join(pairs, "home_fps", "left").select("home_fps", "total", *start), "shop_totals") as rows:
        whole = rows.agg(F.sum("total")).first()[0] or 0.0
        goals = [t * whole / sum(t for _, t in totals) for _, t in totals]
        factors = [1.0 if goal else 0.0 for goal in goals]
        for done in range(ROUNDS):
            scaled = [F.col(n) * F.lit(f) for n, f in zip(names, factors)]
            per_shop = F.col("total") / sum(scaled[1:], scaled[0])
            sums = rows.agg(*(F.sum(per_shop * s) for s in scaled)).first() if whole else goals
            if all(abs(s - goal) <= TOLERANCE * goal for s, goal in zip(sums, goals)):
                break
            factors = [f * goal / s if goal else 0.0 for f, goal, s in zip(factors, goals, sums)]
        else:
            raise ArithmeticError(f"shop and commodity totals still differ after {ROUNDS} rounds: {sums} against {goals}")
        log.info("%d commodities agree with the shops after %d rounds", len(goals), done)
        plan = rows.select("home_fps", F.inline(F.array(*(
            F.struct(F.lit(code).alias("COMMODITY_CODE"), (per_shop * s).alias(QTY)) for (code, _), s in zip(totals, scaled)))))
        return kept(plan.withColumn("prediction_month", F.lit(month)), path)
