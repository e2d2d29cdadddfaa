"""DuckDB SQL that states the result of queries expressible in plain SQL.

Each ``<query>.sql`` file here computes the same rows as the query of that
name in ``passflow.plans.queries``, over the raw tables registered as views
under their own names. The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str | None = None):
    """The SQL text of one query, or a dict of all of them by name."""
    files = {p.name[:-4]: p for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")}
    if name is not None:
        return files[name].read_text()
    return {n: p.read_text() for n, p in sorted(files.items())}
