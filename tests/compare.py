"""Result comparison of Spark jobs with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("ration_txn", "later_txn", "ration_cards", "card_members", "saved_forecasts", "code_labels")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same_value(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL result, as readable messages (empty when equal)."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = rows_of(expected.fetchall())
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in exp_cols]:
        problems.append(f"columns differ: {got_cols} vs {exp_cols}")
        return problems
    got_rows = rows_of(tuple(r) for r in spark_df.collect())
    if len(got_rows) != len(exp_rows):
        problems.append(f"row counts differ: {len(got_rows)} vs {len(exp_rows)}")
    for i, (g, e) in enumerate(zip(got_rows, exp_rows)):
        if not all(same_value(a, b) for a, b in zip(g, e)):
            problems.append(f"row {i}: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
