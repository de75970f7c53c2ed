"""Expected-result SQL of the jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the raw tables, registered as views under their table names
(``ration_txn``, ``ration_cards``, ``card_members``, ``saved_forecasts``, ``code_labels``).  The test suite runs
them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file shipped with the package."""
    folder = resources.files("demandcast.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
