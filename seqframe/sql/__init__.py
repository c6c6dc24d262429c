"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the intake tables registered as views under
their own names, what the query of the same name returns. Tests run these with DuckDB
and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
