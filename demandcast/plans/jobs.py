"""Jobs over a data folder holding the raw inputs as ``<table>.parquet``.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame (jobs that write first materialise what they
write and return it as read back).  Jobs that store results write below the session's storage folder
(see :mod:`demandcast.sources.storage`).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.codes import encode_card_type as encode_type
from demandcast.functions.parsing import shop_id
from demandcast.operators import analysis, approx, audits, features, levels, modeling, panel, planning, report
from demandcast.operators.features import CARD_FEATURES, MONTH
from demandcast.operators.features import household_profile as build_household_profile
from demandcast.plans.backtest import backtest
from demandcast.plans import model_choice
from demandcast.plans.forecast_run import (
    Forecaster,
    fitted_model,
    forecast_level,
    level_features,
    on_disk,
    split_rows,
    with_clean_keys,
)
from demandcast.plans.inputs import Inputs
from demandcast.plans.ranges import forecast_ranges
from demandcast.sources import forecast_store, ingest, report_store
from demandcast.sources.storage import ScratchTable, dataset_path, kept

log = logging.getLogger("demandcast.jobs")

# ---------------------------------------------------------------- ingestion and audits


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction table, written to the shared store and read back."""
    i = Inputs(spark, data_dir)
    return ingest.ingest_transactions(i.raw("ration_txn"), dataset_path(spark, data_dir, "typed", "transactions"))


def ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed member table (age parsed leniently), written to the shared store and read back."""
    i = Inputs(spark, data_dir)
    return ingest.ingest_members(i.raw("card_members"), dataset_path(spark, data_dir, "typed", "members"))


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed card table (household size parsed leniently), written and read back; logs repeated card numbers."""
    i = Inputs(spark, data_dir)
    return ingest.ingest_cards(i.raw("ration_cards"), dataset_path(spark, data_dir, "typed", "cards"))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load summary: rows, allotment range and distinct cards of the three raw inputs."""
    i = Inputs(spark, data_dir)
    return audits.input_profile(i.raw("ration_txn"), i.raw("card_members"), i.raw("ration_cards"))


def card_dimension_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards listed more than once, how many types their copies carry and whether the copies are identical."""
    return audits.card_dimension_check(Inputs(spark, data_dir).raw("ration_cards"))


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection lines repeated with every column equal, with their number of copies."""
    return audits.duplicate_line_audit(Inputs(spark, data_dir).raw("ration_txn"))


def card_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per card type taken from the card table, lines without a type under NULL."""
    i = Inputs(spark, data_dir)
    return audits.card_type_audit(i.lines, i.cards)


def qty_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of quantities per card category written on the lines."""
    return audits.qty_by(Inputs(spark, data_dir).lines, "card_category")


def qty_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of quantities per commodity code."""
    return audits.qty_by(Inputs(spark, data_dir).lines, "COMMODITY_CODE")


# ---------------------------------------------------------------- panel and features


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card x allotment month totals over observed combinations: quantity, visits, commodities."""
    return panel.monthly_totals(Inputs(spark, data_dir).lines, ["card_no"])


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop x commodity pairs that actually occur on some line."""
    return panel.distinct_entities(Inputs(spark, data_dir).lines, ["home_fps", "COMMODITY_CODE"])


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free card x month panel over the global month range, missing months as zero."""
    return panel.dense_panel(Inputs(spark, data_dir).lines, ["card_no"])


def dense_panel_fps_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free shop x commodity x month panel over the observed pairs."""
    return panel.dense_panel(Inputs(spark, data_dir).lines, ["home_fps", "COMMODITY_CODE"])


def _card_panel(i: Inputs) -> DataFrame:
    return panel.dense_panel(i.lines, ["card_no"], counts=())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each month of the panel range."""
    return features.calendar_table(panel.panel_months(Inputs(spark, data_dir).lines))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's quantity 1, 2, 3, 6 and 12 months earlier on the dense panel."""
    p = _card_panel(Inputs(spark, data_dir))
    return p.select("card_no", MONTH, "total_qty", *features.lag_columns(["card_no"], features.LAGS))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each card's previous 3 and 6 months."""
    p = _card_panel(Inputs(spark, data_dir))
    return p.select("card_no", MONTH, *features.rolling_columns(["card_no"]))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's change against the same month a year earlier (not a model input: it holds the label)."""
    p = _card_panel(Inputs(spark, data_dir))
    lag12 = features.lag_columns(["card_no"], [12])[0]
    return p.select("card_no", MONTH, "total_qty", lag12).withColumn(
        "yoy_change", F.col("total_qty") - F.col("lag_12"))


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier active months, mean earlier quantity, panel position and activity rate per card-month."""
    p = _card_panel(Inputs(spark, data_dir))
    return p.select("card_no", MONTH, *features.history_columns(["card_no"]))


def encode_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed numeric model code of each card row's type."""
    cards = Inputs(spark, data_dir).raw("ration_cards")
    return cards.select("card_no", "CARD_TYPE", encode_type("CARD_TYPE").alias("card_type_encoded"))


def household_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card household profile from the member list."""
    return build_household_profile(Inputs(spark, data_dir).members)


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card panel rows with household profile, card type, its code and household size."""
    i = Inputs(spark, data_dir)
    out = features.attach_demographics(_card_panel(i), build_household_profile(i.members), i.cards)
    return out.select("card_no", MONTH, "total_qty", "num_members", "avg_age", "gender_ratio", "num_children",
                      "num_adults", "num_elderly", "CARD_TYPE", "card_type_encoded", "NO_OF_MEMBERS")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-level model table: the 25 features and the label per card-month."""
    i = Inputs(spark, data_dir)
    feats, _ = level_features(i.lines, "card", i.members, i.cards)
    return feats


def feature_table_fps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop-level model table: the 17 time features and the label per shop-month."""
    feats, _ = level_features(Inputs(spark, data_dir).lines, "fps")
    return feats


# ---------------------------------------------------------------- model rows, baselines and learners


def _card_features(i: Inputs) -> DataFrame:
    feats, _ = level_features(i.lines, "card", i.members, i.cards)
    return feats


def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card, month and quantity of the rows with every feature, written so that the check for rows doesn't build them twice."""
    rows = modeling.training_rows(_card_features(Inputs(spark, data_dir)), CARD_FEATURES).select("card_no", MONTH, "total_qty")
    return modeling.require_rows(kept(rows, dataset_path(spark, data_dir, "complete_rows")))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-level feature rows with every feature present; fails when none qualify."""
    return _complete_rows(spark, data_dir)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows split by time: the latest month is the holdout."""
    return modeling.temporal_split(_complete_rows(spark, data_dir)).select("card_no", MONTH, "total_qty", "split")


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's features at the last panel month, gaps as 0, labelled with the next month."""
    i = Inputs(spark, data_dir)
    rows = modeling.scoring_rows(_card_features(i), CARD_FEATURES, bounds=panel.month_bounds(i.lines))
    return rows.select("card_no", "prediction_month", *CARD_FEATURES)


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both naive baselines scored from each card's row at the last panel month."""
    return analysis.last_row_baselines(Inputs(spark, data_dir).lines)


def baseline_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecasts for the month after the data, from the last observed months."""
    i = Inputs(spark, data_dir)
    return analysis.next_month_baselines(_card_panel(i), bounds=panel.month_bounds(i.lines))


def _few_rows(df: DataFrame) -> DataFrame:
    """A result of a few rows, such as metrics, that no longer depends on tables of the job."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _baseline_accuracy(features: DataFrame, columns: list[str]) -> DataFrame:
    """Holdout accuracy of both baselines; of the complete rows only what they need is stored."""
    needed = modeling.training_rows(features, columns).select(MONTH, "total_qty", *modeling.BASELINE_SOURCE.values())
    with ScratchTable(needed, "baseline_rows") as rows:
        _, test = split_rows(rows, list(modeling.BASELINE_SOURCE.values()))
        return _few_rows(modeling.baseline_metrics(test))


def evaluate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the last-value and rolling-mean baselines at card level."""
    return _baseline_accuracy(_card_features(Inputs(spark, data_dir)), CARD_FEATURES)


@contextmanager
def _card_split(spark: SparkSession, data_dir: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Training and holdout rows at card level, stored until the context ends."""
    complete = modeling.training_rows(_card_features(Inputs(spark, data_dir)), CARD_FEATURES)
    with ScratchTable(complete, "features") as rows:
        yield split_rows(rows, CARD_FEATURES)


def _train_metrics(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    with _card_split(spark, data_dir) as (train, test):
        model = fitted_model(train, CARD_FEATURES, model_type, dataset_path(spark, data_dir, "models"))
        counts = train.agg(F.count(F.lit(1)).alias("num_train")).crossJoin(test.agg(F.count(F.lit(1)).alias("num_test")))
        return _few_rows(modeling.holdout_metrics(model, test).crossJoin(counts))


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on card-level training months and kept; holdout accuracy and row counts."""
    return _train_metrics(spark, data_dir, "gradient_boosting")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest fitted on card-level training months; holdout accuracy and row counts."""
    return _train_metrics(spark, data_dir, "random_forest")


def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression on standardised card-level features; its coefficients and intercept."""
    with _card_split(spark, data_dir) as (train, _):
        return modeling.ridge_coefficients(modeling.fit_ridge(train, CARD_FEATURES), train)


def predict_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card forecasts of the fitted ridge model, clipped at zero."""
    i = Inputs(spark, data_dir)
    with on_disk(_card_features(i)) as feats:
        train, _ = split_rows(feats, CARD_FEATURES)
        scored = modeling.fit_ridge(train, CARD_FEATURES).predict(
            modeling.scoring_rows(feats, CARD_FEATURES, bounds=panel.month_bounds(i.lines)))
        forecast = scored.select("card_no", modeling.clip_at_zero("prediction").alias("predicted_qty_kg"), "prediction_month")
        return kept(forecast, dataset_path(spark, data_dir, "ridge_forecast"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking of the 25 card-level features in the boosted model, fitted only if none is kept for this data."""
    with _card_split(spark, data_dir) as (train, _):
        return modeling.importance_table(
            fitted_model(train, CARD_FEATURES, "gradient_boosting", dataset_path(spark, data_dir, "models")))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of each learner and both baselines at card level, to choose a model."""
    with _card_split(spark, data_dir) as (train, test):
        return _few_rows(model_choice.compared(train, test, CARD_FEATURES, dataset_path(spark, data_dir, "models")))


def feature_effects_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each learner's error grows when one feature's values are shuffled."""
    i = Inputs(spark, data_dir)
    return model_choice.effects_by_model(i.lines, i.members, i.cards, dataset_path(spark, data_dir, "models"))


# ---------------------------------------------------------------- whole forecasting runs


def _forecast(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    household = level in ("card", "card_commodity")
    run = forecast_level(i.lines, level, i.members if household else None, i.cards if household else None,
                         store_path=dataset_path(spark, data_dir, "forecast_runs"))
    return run.forecast


def forecast_card_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole card-level run: features with household data, holdout fit, forecast stored as a new run."""
    return _forecast(spark, data_dir, "card")


def forecast_fps_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole shop-level run: time features, holdout fit, forecast stored as a new run."""
    return _forecast(spark, data_dir, "fps")


def forecast_commodity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole commodity-level run: time features, holdout fit, forecast stored as a new run."""
    return _forecast(spark, data_dir, "commodity")


def forecast_fps_commodity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole shop x commodity run: time features, holdout fit, forecast stored as a new run."""
    return _forecast(spark, data_dir, "fps_commodity")


def forecast_card_commodity_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole card x commodity run with household features; forecast stored as a new run."""
    return _forecast(spark, data_dir, "card_commodity")


def forecast_shop_visits(spark: SparkSession, data_dir: str, keys=("home_fps", "card_category"),
                         label: str = "num_transactions", lags=(1, 2, 3, 6)) -> DataFrame:
    """Visits that each shop should expect next month per card category; or any measure for any entity keys."""
    run = Forecaster(with_clean_keys(Inputs(spark, data_dir).lines, keys), keys, label=label, lags=lags)
    log.info("holdout accuracy for %s: %s", label, run.train().first())
    forecast = kept(run.predict_next_month(), dataset_path(spark, data_dir, "entity_forecasts", "-".join((label, *keys))))
    run.close()
    return forecast


def shop_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the shop-level model in every past month, fitted on earlier months only, next to both baselines."""
    lines = Inputs(spark, data_dir).lines.withColumn("home_fps", shop_id("home_fps"))
    return backtest(*level_features(lines, "fps"))


def forecast_shop_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecast of each shop with a range that should hold the demand nine times out of ten."""
    lines = Inputs(spark, data_dir).lines.withColumn("home_fps", shop_id("home_fps"))
    return forecast_ranges(lines, "fps", dataset_path(spark, data_dir, "shop_ranges"))


def forecast_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card forecasts for the month after the data by the model most accurate on the holdout, fitted anew on all months."""
    i = Inputs(spark, data_dir)
    return model_choice.forecast_with_best(
        i.lines, i.members, i.cards, dataset_path(spark, data_dir, "models"), dataset_path(spark, data_dir, "forecast_runs"))


# ---------------------------------------------------------------- forecast store


def save_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved run written to the store by level and run id, and read back."""
    saved = Inputs(spark, data_dir).saved
    return forecast_store.write_runs(saved, dataset_path(spark, data_dir, "saved_forecast_runs"))


def latest_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest saved card-level run; fails when there is none."""
    return forecast_store.latest_run(Inputs(spark, data_dir).saved, "card")


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, total, mean and month of the newest card-level run."""
    return report.forecast_summary(forecast_store.latest_run(Inputs(spark, data_dir).saved, "card"))


def top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cards with the largest forecast in the newest card-level run."""
    return report.top_forecasts(forecast_store.latest_run(Inputs(spark, data_dir).saved, "card"))


# ---------------------------------------------------------------- report


def _master(i: Inputs) -> DataFrame:
    return report.forecast_master(forecast_store.latest_run(i.saved, "card"), i.cards, i.lines)


def forecast_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest card forecasts tagged with card type and latest shop, the base of the report views."""
    return _master(Inputs(spark, data_dir))


def mapped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows whose card has a known shop."""
    return report.mapped_cards(_master(Inputs(spark, data_dir)))


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows and rows with a known shop, per card type and in total."""
    return report.master_coverage(_master(Inputs(spark, data_dir)))


def overall_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 1: grand total, cards, shops and the two averages."""
    return report.overall_aggregate(_master(Inputs(spark, data_dir)))


def overall_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 1 as five named metrics."""
    return report.overall_metrics_long(report.overall_aggregate(_master(Inputs(spark, data_dir))))


def card_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 2: forecast per card type with its share of the grand total."""
    return report.card_type_breakdown(_master(Inputs(spark, data_dir)))


def shop_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 3: forecast per shop, largest first."""
    return report.shop_breakdown(_master(Inputs(spark, data_dir)))


def shop_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 4: forecast per shop and card type."""
    return report.shop_type_breakdown(_master(Inputs(spark, data_dir)))


def shop_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops by card-type columns with shop totals and a TOTAL row."""
    return report.shop_type_pivot(_master(Inputs(spark, data_dir)))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks that the type, shop and shop x type views sum to the grand total."""
    return report.reconcile_totals(_master(Inputs(spark, data_dir)))


def reconcile_card_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks each pivot column total against view 2's total for that type."""
    master = _master(Inputs(spark, data_dir))
    return report.reconcile_card_types(report.shop_type_pivot(master), report.card_type_breakdown(master))


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report view 5: actual quantity, visits, cards and mean per card per allotment month."""
    return report.monthly_history(Inputs(spark, data_dir).lines)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history followed by the forecast month's total."""
    i = Inputs(spark, data_dir)
    run = forecast_store.latest_run(i.saved, "card")
    master = report.forecast_master(run, i.cards, i.lines)
    month = run.agg(F.min("prediction_month").alias("prediction_month"))
    return report.history_with_forecast(report.monthly_history(i.lines), report.overall_aggregate(master), month)


def top_shops_with_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest shops by forecast plus one row for all the others."""
    return report.top_shops_with_remainder(report.shop_breakdown(_master(Inputs(spark, data_dir))))


def top_pivot_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 pivot rows with the largest shop total."""
    return report.top_pivot_shops(report.shop_type_pivot(_master(Inputs(spark, data_dir))))


def card_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each card type in the card table."""
    i = Inputs(spark, data_dir)
    return report.card_type_labels(i.raw("ration_cards"), i.labels)


def card_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (card, card type) pairs of the card table."""
    return report.card_type_map(Inputs(spark, data_dir).raw("ration_cards"))


def latest_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's shop on its latest line in allotment order."""
    return report.latest_shop(Inputs(spark, data_dir).raw("ration_txn"))


def level_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card-to-shop link in the history."""
    return report.level_mapping(Inputs(spark, data_dir).raw("ration_txn"))


def rollup_forecast_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card forecasts credited in full to every shop each card ever used."""
    i = Inputs(spark, data_dir)
    return report.rollup_forecast(forecast_store.latest_run(i.saved, "card"), i.raw("ration_txn"), mapping="all")


def rollup_forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card forecasts moved to each card's latest shop, conserving the total."""
    i = Inputs(spark, data_dir)
    return report.rollup_forecast(forecast_store.latest_run(i.saved, "card"), i.raw("ration_txn"),
                                  mapping="latest")


def save_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five report views of the newest card run written under one report id, listed as read back."""
    from demandcast.plans.report_run import build_views

    i = Inputs(spark, data_dir)
    master = _master(i).persist()
    try:
        return report_store.write_views(build_views(master, i.lines), dataset_path(spark, data_dir, "report_views"),
                                        report_store.claimed_report_id(spark, dataset_path(spark, data_dir, "report_views")))
    finally:
        master.unpersist()


def forecast_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole report job: views written under one report id, reconciliation checked strictly.

    Returns the written views with their rows and whether everything reconciles.
    """
    from demandcast.plans.report_run import run_report

    return run_report(spark, Inputs(spark, data_dir), dataset_path(spark, data_dir, "report_views"))


# ---------------------------------------------------------------- analyses


def segment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection lines of type-A cards, typed by the card table."""
    i = Inputs(spark, data_dir)
    return analysis.segment_transactions(i.lines, i.raw("ration_cards"), "A")


def segment_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and deviation of type-A per-card monthly totals; logs untyped lines."""
    i = Inputs(spark, data_dir)
    return analysis.segment_monthly_stats(i.lines, i.raw("ration_cards"), "A")


def new_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered cards without any collection line."""
    i = Inputs(spark, data_dir)
    return analysis.new_cards(i.raw("ration_cards"), i.raw("ration_txn"))


def profile_mean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean panel quantity per card type and household size."""
    i = Inputs(spark, data_dir)
    return analysis.profile_mean_table(analysis.card_row_totals(i.lines, i.cards))


def cold_start_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand estimates for new cards from similar households."""
    i = Inputs(spark, data_dir)
    return analysis.cold_start_estimate(i.cards, i.lines)


def complete_card_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-mean baseline for cards with history, cold-start estimate for registered cards without."""
    i = Inputs(spark, data_dir)
    hist = baseline_forecasts(spark, data_dir).where(F.col("method") == "rolling_mean")
    month = F.broadcast(panel.month_bounds(i.lines).select(
        F.date_format(F.add_months("last_month", 1), "yyyy-MM").alias("_pm")))
    cold = analysis.cold_start_estimate(i.cards, i.lines).crossJoin(month).select(
        "card_no", F.col("estimated_qty").alias("predicted_qty_kg"), F.lit("cold_start").alias("source"),
        F.col("_pm").alias("prediction_month"))
    return hist.select("card_no", "predicted_qty_kg", F.lit("history").alias("source"),
                       "prediction_month").unionByName(cold)


def inactive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose last active month lies three or more months before the end of the data."""
    i = Inputs(spark, data_dir)
    return analysis.inactive_cards(panel.monthly_totals(i.lines), bounds=panel.month_bounds(i.lines))


def card_activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, continuing, returning and lapsed collectors per month."""
    return analysis.card_activity_transitions(_card_panel(Inputs(spark, data_dir)))


def collection_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, visits and quantity by months between allotment and collection."""
    return analysis.collection_timing(Inputs(spark, data_dir).lines)


def shop_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, visits and cards per shop and allotment month."""
    return analysis.shop_month_history(Inputs(spark, data_dir).lines)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of saved card runs whose month has since been observed."""
    i = Inputs(spark, data_dir)
    return analysis.forecast_vs_actual(i.saved, panel.monthly_totals(i.lines), month_table=panel.panel_months(i.lines))


def shop_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-mean baseline per card, tagged with type and latest shop, summed per shop."""
    i = Inputs(spark, data_dir)
    fc = baseline_forecasts(spark, data_dir).where(F.col("method") == "rolling_mean")
    master = report.forecast_master(fc, i.cards, i.lines)
    return report.shop_breakdown(master)


# ---------------------------------------------------------------- approximate variants


def approx_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history with sketched distinct counts."""
    return approx.approx_monthly_history(Inputs(spark, data_dir).lines)


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of per-card monthly totals per card type."""
    i = Inputs(spark, data_dir)
    return approx.approx_segment_quantiles(i.lines, i.raw("ration_cards"))


def approx_shop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop exact line count and sketched distinct cards."""
    return approx.approx_shop_reach(Inputs(spark, data_dir).raw("ration_txn"))


def approx_top_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 shops with the most lines."""
    return approx.approx_top_shops(Inputs(spark, data_dir).raw("ration_txn"))


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(table that a stream reads, folder of its tables and progress).

    The folder belongs to the data folder, so a job that runs again goes on where it stopped.
    """
    return f"{data_dir}/ration_txn.parquet", dataset_path(spark, data_dir, "streams", name)


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's collection lines into a typed line table and return the table once caught up."""
    from demandcast.streaming.lines import LineTable, ingest_stream

    source, root = _stream(spark, data_dir, "lines")
    ingest_stream(spark, source, f"{root}/lines", f"{root}/progress").awaitTermination()
    return LineTable(f"{root}/lines").lines(spark)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card x month totals maintained by a restartable stream over the folder's lines."""
    from demandcast.streaming.monthly import monthly_totals_stream

    source, root = _stream(spark, data_dir, "monthly_totals")
    query, table = monthly_totals_stream(spark, source, root, f"{root}/progress")
    query.awaitTermination()
    return table.read(spark)


def stream_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history maintained by a restartable stream over the folder's lines."""
    from demandcast.streaming.monthly import monthly_history_stream

    source, root = _stream(spark, data_dir, "monthly_history")
    query, table = monthly_history_stream(spark, source, root, f"{root}/progress")
    query.awaitTermination()
    return table.read(spark)


def stream_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time features of every card and month, kept current by a restartable stream over the folder's lines."""
    from demandcast.streaming.card_features import card_features_stream

    source, root = _stream(spark, data_dir, "card_features")
    query, table = card_features_stream(spark, source, root, f"{root}/progress")
    query.awaitTermination()
    return table.read(spark)


def stream_shop_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected and remaining part of each shop's forecast, kept by a restartable stream over the folder's lines."""
    from demandcast.streaming.drawdown import drawdown_stream, read_drawdown

    source, root = _stream(spark, data_dir, "shop_drawdown")
    drawdown_stream(spark, source, Inputs(spark, data_dir).saved, root).awaitTermination()
    return read_drawdown(spark, root)


# ---------------------------------------------------------------- repaired ids and plans


def card_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach list: cards by months since their last collection and by their share of active months."""
    return planning.card_churn_risk(Inputs(spark, data_dir).lines, dataset_path(spark, data_dir, "churn_risk"))


def card_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many collection lines find their card as written, after repair of its spelling, or not at all."""
    i = Inputs(spark, data_dir)
    return planning.card_match_repair(i.raw("ration_txn"), i.raw("ration_cards"))


def repair_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned collection lines, written next to the quarantined ones, where later jobs find both.

    Logs how many lines were repaired, dropped as repeats and quarantined.
    """
    i = Inputs(spark, data_dir)
    raw = i.raw("ration_txn")
    seen = Observation()
    clean, quarantined = planning.repair_lines(raw, i.raw("ration_cards"), seen)
    clean = kept(clean, dataset_path(spark, data_dir, "repaired", "lines"))
    quarantined = kept(quarantined, dataset_path(spark, data_dir, "repaired", "quarantined"))
    lines, good, bad = raw.count(), clean.count(), quarantined.count()
    log.info("%d lines: %d repaired, %d dropped as repeats, %d quarantined", lines, seen.get["repaired"],
             lines - good - bad, bad)
    return clean


def commodity_supply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each commodity each shop needs next month, from the newest card forecasts."""
    i = Inputs(spark, data_dir)
    return planning.commodity_supply_plan(forecast_store.latest_run(i.saved, "card"), i.lines)


def rollup_forecast_any_level(spark: SparkSession, data_dir: str, level: str = "card",
                              target=("card_category", "COMMODITY_CODE")) -> DataFrame:
    """The newest forecast of a level moved to any columns of the lines, its total conserved."""
    i = Inputs(spark, data_dir)
    return levels.split_forecast(forecast_store.latest_run(i.saved, level), forecast_store.LEVEL_KEYS[level], i.lines, target)


def reconcile_forecast_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shop x commodity plan that agrees with the card, shop and commodity forecasts of the month."""
    i = Inputs(spark, data_dir)
    return levels.reconcile_levels(i.saved, i.lines, dataset_path(spark, data_dir, "reconciled_forecast"))


def stock_plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each past month's stock plan would have missed what the shops handed out."""
    return planning.stock_plan_backtest(Inputs(spark, data_dir).lines)


def card_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose type on the lines of both years changes, period by period, against their registered type."""
    i = Inputs(spark, data_dir)
    return planning.card_type_drift(i.raw("ration_cards"), i.raw("ration_txn"), i.raw("later_txn"))


def shop_capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's forecast of each shop against the most it ever handed out in a month."""
    i = Inputs(spark, data_dir)
    return planning.shop_capacity_gap(forecast_store.latest_run(i.saved, "card"), i.lines)


def forecast_shop_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card forecasts rolled up to shops next to the shop-level forecast of the same month."""
    i = Inputs(spark, data_dir)
    return planning.forecast_shop_rollup_check(i.saved, i.lines)


def forecast_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every card, store the run and report on that run by shop and card type."""
    from demandcast.plans.report_run import run_report

    i = Inputs(spark, data_dir)
    run = forecast_level(i.lines, "card", i.members, i.cards, store_path=dataset_path(spark, data_dir, "forecast_runs"))
    run_report(spark, i, dataset_path(spark, data_dir, "report_views"), run=run.forecast)
    month = F.broadcast(run.forecast.agg(F.max("prediction_month").alias("prediction_month")))
    master = report.forecast_master(run.forecast, i.cards, i.lines)
    return master.groupBy("home_fps", "CARD_TYPE").agg(
        F.sum("predicted_qty_kg").alias("total_qty_kg"), F.count(F.lit(1)).alias("num_cards"),
    ).crossJoin(month).select("home_fps", "CARD_TYPE", "prediction_month", "total_qty_kg", "num_cards")


# ---------------------------------------------------------------- further audits and comparisons


def unparsable_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quantity texts that do not parse as numbers, with how many lines carry each, to fix at the source."""
    return audits.unparsable_quantities(Inputs(spark, data_dir).raw("ration_txn"))


def level_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of both naive baselines at every forecasting level, one row per (level, method).

    Uses each level's own feature rows and holdout month, so it shows at which level naive forecasts already
    suffice before any model is fitted.
    """
    i = Inputs(spark, data_dir)
    out = None
    for level in forecast_store.LEVEL_KEYS:
        household = level in ("card", "card_commodity")
        feats, cols = level_features(i.lines, level, i.members if household else None,
                                     i.cards if household else None)
        rows = _baseline_accuracy(feats, cols).select(F.lit(level).alias("level"), "method", "MAE", "RMSE", "MAPE", "R2")
        out = rows if out is None else out.unionByName(rows)
    return out


def household_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows whose declared household size disagrees with their member list."""
    i = Inputs(spark, data_dir)
    return audits.household_size_mismatch(i.cards, i.members)


def shop_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, cards that collected and cards that went to another shop than in their month before."""
    return analysis.shop_switching(Inputs(spark, data_dir).raw("ration_txn"))
