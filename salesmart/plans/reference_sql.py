"""Plain-SQL statements (DuckDB dialect) of what the queries return, used to test them.

``star_schema.sql`` rebuilds the cleaned star schema as CTEs over the raw feeds (registered as
views named after them); each other file is a SELECT appended to those CTEs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "star_schema"


def _text(name: str) -> str:
    return resources.files("salesmart.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the star-schema CTEs followed by its SELECT."""
    return _text(PRELUDE) + "\n" + _text(name)


def statements() -> list[str]:
    """Names of all reference statements."""
    folder = resources.files("salesmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)
