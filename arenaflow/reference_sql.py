"""Reference SQL for queries whose result plain SQL can state.

A query's SQL is a ``<query>.sql`` file beside the module that implements it
(in :mod:`arenaflow.operators`, :mod:`arenaflow.plans` or
:mod:`arenaflow.streaming`).  It is DuckDB SQL over the raw tables, registered
as views under their table names; tests run the query and its SQL on the same
tables and compare the results.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("arenaflow.operators", "arenaflow.plans", "arenaflow.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file beside the query code."""
    out = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
