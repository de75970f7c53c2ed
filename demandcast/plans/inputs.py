"""Typed inputs of a data folder, shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.ingest import typed_cards, typed_members, typed_transactions
from demandcast.sources.tables import load


@dataclass
class Inputs:
    """Raw and typed views of one data folder; every frame is lazy."""

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"

    def raw(self, table: str) -> DataFrame:
        return load(self.spark, self.data_dir, table, self.fmt)

    @property
    def lines(self) -> DataFrame:
        return typed_transactions(self.raw("ration_txn"))

    @property
    def members(self) -> DataFrame:
        return typed_members(self.raw("card_members"))

    @property
    def cards(self) -> DataFrame:
        return typed_cards(self.raw("ration_cards"))

    @property
    def saved(self) -> DataFrame:
        return self.raw("saved_forecasts")

    @property
    def labels(self) -> DataFrame:
        return self.raw("code_labels")
