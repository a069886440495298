"""File sinks with overwrite semantics, so a re-run replaces its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("parquet", "csv", "json")


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                 rows_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet (snappy), header CSV or JSON lines; other formats are rejected."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode(mode)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if fmt == "parquet":
        writer.option("compression", "snappy").parquet(path)
    elif fmt == "csv":
        (writer.option("header", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.json(path)
