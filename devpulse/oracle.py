"""Reference SQL of the queries, for checking them with an independent engine.

Each ``<query>.sql`` file beside a query's code states in plain SQL (DuckDB
dialect) what that query returns, over the input tables registered as views
under their own names. Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
