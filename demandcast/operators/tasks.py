"""Rows dealt out so that what one task holds in memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Distinct counts and groups of whole lines keep nearly every row of a task in memory until it ends, about 600 bytes each.
TASK_ROWS = 1_000_000


def small_tasks(rows: DataFrame, *columns: str) -> DataFrame:
    """The same rows, dealt by the values of ``columns`` to tasks of about ``TASK_ROWS`` rows; few rows stay as they are.

    Tasks that read files take as many rows as the files' blocks hold, which in well compressed tables are many millions.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return rows.repartition(tasks, *columns) if tasks > 1 else rows
