"""Reference SQL for DuckDB that states what a query returns.

Each ``sql/<query>.sql`` file beside the jobs computes one query's result
directly from the raw tables (registered as views under their own
names).  Tests run the file in DuckDB and compare it with the Spark job
of the same name in ``jobs``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Map of query name to its DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
