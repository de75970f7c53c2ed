"""Command line: ``python -m demandcast <command> ...``, or ``spark-submit demandcast/__main__.py <command> ...``
with the package shipped to the cluster (``--py-files``).

Commands
  forecast   fit a level's model, print holdout accuracy, store the next-month forecast as a new run
  report     write the five report views of the newest stored card-level run and check they reconcile
  segment    monthly consumption statistics of one card type

The data folder holds one file per input (``ration_txn``, ``ration_cards``, ``card_members`` and, for reports,
``saved_forecasts``) as Parquet or CSV.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="demandcast", description="Monthly grain demand forecasting on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    f = sub.add_parser("forecast", help="fit, evaluate and store a next-month forecast")
    f.add_argument("--level", default="card",
                   choices=["card", "fps", "commodity", "fps_commodity", "card_commodity"])
    f.add_argument("--model", default="gradient_boosting", choices=["gradient_boosting", "random_forest", "linear"])
    f.add_argument("--horizon", default="last_row", choices=["last_row", "next"])
    f.add_argument("--store", required=True, help="forecast-run store (partitioned by level and run id)")
    f.add_argument("--csv", default=None, help="also export the forecast as CSV to this folder")
    r = sub.add_parser("report", help="write the report views of the newest card-level run")
    r.add_argument("--views", required=True, help="folder of the report-view store")
    r.add_argument("--store", default=None, help="forecast-run store to take the newest run from; "
                   "defaults to the data folder's saved_forecasts")
    s = sub.add_parser("segment", help="monthly consumption statistics of one card type")
    s.add_argument("--segment", default="A")
    for q in (f, r, s):
        q.add_argument("--data-dir", required=True)
        q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    from demandcast.session import get_session

    spark = get_session(f"demandcast-{args.command}")
    from demandcast.plans.inputs import Inputs

    inputs = Inputs(spark, args.data_dir, args.format)
    if args.command == "forecast":
        from demandcast.operators.report import forecast_summary, top_k
        from demandcast.plans.forecast_run import forecast_level

        household = args.level in ("card", "card_commodity")
        run = forecast_level(inputs.lines, args.level, inputs.members if household else None,
                             inputs.cards if household else None, model_type=args.model,
                             store_path=args.store, horizon=args.horizon)
        run.metrics.show(truncate=False)
        forecast_summary(run.forecast).show(truncate=False)
        top_k(run.forecast, 10, [F.desc("predicted_qty_kg"), *[F.asc(k) for k in run.keys]],
              [*run.keys, "predicted_qty_kg"]).show(truncate=False)
        if args.model != "linear":
            run.importances().where("rank <= 5").orderBy("rank").show(truncate=False)
        if args.csv:
            run.forecast.write.mode("overwrite").option("header", True).csv(args.csv)
        print(f"stored run {run.run_id} of level {args.level} in {args.store}")
    elif args.command == "report":
        from demandcast.plans.report_run import run_report
        from demandcast.sources.forecast_store import read_store

        if args.store:
            inputs = _with_saved(inputs, read_store(spark, args.store))
        run_report(spark, inputs, args.views).show(truncate=False)
    elif args.command == "segment":
        from demandcast.operators.analysis import segment_monthly_stats

        segment_monthly_stats(inputs.lines, inputs.raw("ration_cards"), args.segment).show(truncate=False)
    return 0


def _with_saved(inputs, saved):
    """Inputs whose saved forecasts come from a forecast-run store instead of the data folder."""
    from demandcast.plans.inputs import Inputs

    class StoredInputs(Inputs):
        @property
        def saved(self):
            return saved

    return StoredInputs(inputs.spark, inputs.data_dir, inputs.fmt)


if __name__ == "__main__":
    sys.exit(main())
