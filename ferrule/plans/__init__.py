"""Whole jobs and one function per query, each taking ``(spark, root)``.

Some queries also have a plain SQL statement beside their code that states
the same result over the input tables registered under their names; tests
run it with DuckDB and compare.
"""

from __future__ import annotations

import os

# Load rules and accepted rows of the feeds, which the statements about feeds start with.
_FEEDS = "accepted_feeds"
_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package, whole."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return reference_sql(_FEEDS) + text if f"{_FEEDS}.sql" in text.partition("\n")[0] else text


def reference_sql_names() -> list[str]:
    """Names of every query that has a SQL statement here."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and f != f"{_FEEDS}.sql")
