"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw tables as views under their own
names.  A file may use another query's result by writing its name in
double braces, ``{{daily_report_load}}``; the loader puts that query's SQL
there as a subquery.  Files whose names start with ``_`` are shared
steps, used the same way but not queries themselves.  Tests run the expanded text with DuckDB and compare
it with the Spark job.
"""

from __future__ import annotations

import re
from importlib import resources

_USE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL refers to itself: {' -> '.join(seen + (name,))}")

    def use(match: re.Match) -> str:
        return "(\n" + _expand(match.group(1), raw, seen + (name,)) + "\n)"
    return _USE.sub(use, raw[name])


def reference_sql() -> dict[str, str]:
    """All reference SQL texts keyed by query name, with uses of other queries expanded."""
    raw = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            raw[item.name[:-4]] = item.read_text()
    return {name: _expand(name, raw) for name in raw if not name.startswith("_")}
