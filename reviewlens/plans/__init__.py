"""Analyses over the review tables, each a function from DataFrames to a DataFrame.

Some analyses also ship a plain SQL statement (``<name>.sql`` beside the code)
that states the same result over views named after the tables; the test-suite
runs it in DuckDB and compares.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
