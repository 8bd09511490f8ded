"""Independent SQL statements of what some queries return, for tests.

The statements live as ``.sql`` files in ``strata/plans/sql``, one per query,
named after the query. ``layers.sql`` defines the silver and gold layers as
common table expressions over the raw tables; each query's statement is
prefixed with them. The SQL reads the raw tables under their own names and is
written for DuckDB, so a second engine checks the Spark plans.
"""

from __future__ import annotations

from importlib import resources

LAYERS = "layers.sql"


def _load() -> dict[str, str]:
    folder = resources.files("strata.plans").joinpath("sql")
    layers = folder.joinpath(LAYERS).read_text()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != LAYERS:
            out[entry.name[: -len(".sql")]] = f"WITH\n{layers}\n{entry.read_text()}"
    return out


ORACLE_SQL: dict[str, str] = _load()
