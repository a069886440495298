"""The prefixed review export: CSV reading, typing and date parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.operators.prepare import conform_columns

# Date formats of the export, tried in this order; the first that matches the
# whole string wins.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

# Canonical names of the export's prefixed columns, in output order.
CONFORMED = (("review_id", "review_id"), ("reviewer_id", "user_id"), ("business_id", "business_id"),
             ("review_stars", "stars"), ("review_date", "date"), ("review_useful", "useful"),
             ("review_text", "text"), ("business_name", "name"), ("business_city", "city"),
             ("business_state", "state"), ("business_stars", "business_stars"),
             ("business_categories", "categories"), ("reviewer_name", "user_name"))


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Header CSV under a fixed schema, as written by the CSV sink.

    Quoted multi-line text is kept, surrounding spaces are kept, a quoted
    empty field is the empty string and an unquoted empty field is null.
    """
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0001").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The review export from header CSV, all columns as text (no inference)."""
    return read_csv_table(spark, path, schemas.REVIEW_EXPORT)


def parse_any_date(c: str | Column) -> tuple[Column, Column]:
    """(timestamp, pattern) of the first matching format; both null when none matches."""
    col = F.col(c) if isinstance(c, str) else c
    tries = [(F.try_to_timestamp(col, F.lit(fmt)), fmt) for fmt in DATE_FORMATS]
    parsed = F.coalesce(*[t for t, _ in tries])
    pattern = F.lit(None).cast("string")
    for t, fmt in reversed(tries):
        pattern = F.when(t.isNotNull(), F.lit(fmt)).otherwise(pattern)
    return parsed, pattern


def decimal_or_null(c: str | Column) -> Column:
    """A trimmed plain decimal number ('4', '4.0') as double; anything else null."""
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(col.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), col.try_cast("double"))


def integer_or_null(c: str | Column) -> Column:
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(col.rlike(r"^[+-]?[0-9]+$"), col.try_cast("bigint"))


def parse_export_dates(export: DataFrame) -> DataFrame:
    parsed, pattern = parse_any_date("review_date")
    return export.select("row_index", "review_date", parsed.alias("parsed"), pattern.alias("pattern"))


def typed_csv_scan(export: DataFrame) -> DataFrame:
    """The all-text export cast to declared types; casting never fails the job."""
    parsed, _ = parse_any_date("review_date")
    return export.select(
        "row_index", "review_id", "business_id", "reviewer_id",
        decimal_or_null("review_stars").alias("review_stars"),
        decimal_or_null("business_stars").alias("business_stars"),
        integer_or_null("review_useful").alias("review_useful"),
        parsed.alias("review_date"), "review_text")


def conform_export(export: DataFrame) -> DataFrame:
    """Drop the index column and rename prefixed columns to canonical names, values unchanged."""
    return conform_columns(export, list(CONFORMED))
