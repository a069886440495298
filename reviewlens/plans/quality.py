"""Data-quality jobs: table validation and null profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import review_time, rounded


class ValidationError(RuntimeError):
    """Raised when a table fails validation (a null key)."""


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage of every column, from one pass over the table."""
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot(["total_rows"], df.columns, "column_name", "null_count")
    return long.select("column_name", "null_count",
                       rounded(F.try_divide(F.col("null_count") * 100.0, F.col("total_rows")), 2).alias("null_pct"),
                       "total_rows")


def _table_check(df: DataFrame, name: str, key: str, date_col: str | None,
                 distinct_businesses: bool = False) -> DataFrame:
    bad_date = (F.count_if(review_time(date_col).isNull()) if date_col else F.lit(0).cast("long"))
    distinct = (F.count_distinct("business_id") if distinct_businesses else F.lit(None).cast("long"))
    row = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(key).isNull()).alias("null_key_count"),
                 bad_date.alias("bad_date_count"), distinct.alias("distinct_businesses"))
    return row.select(F.lit(name).alias("table_name"), "*")


def validate_tables(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame | None) -> DataFrame:
    """One row per table: counts, null keys, unparseable dates and a status (ok, warn, fail)."""
    parts = [_table_check(businesses, "businesses", "business_id", None),
             _table_check(reviews, "reviews", "review_id", "date", distinct_businesses=True)]
    if reviewers is not None:
        parts.append(_table_check(reviewers, "reviewers", "user_id", "yelping_since"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (F.when(F.col("null_key_count") > 0, "fail").when(F.col("bad_date_count") > 0, "warn")
               .otherwise("ok"))
    return out.select("table_name", "row_count", "null_key_count", F.col("bad_date_count").cast("long"),
                      "distinct_businesses", status.alias("status"))


def require_valid(report: DataFrame) -> DataFrame:
    """Stop the job when any table failed; returns the (small, one row per table) report."""
    failed = [r.table_name for r in report.where(F.col("status") == "fail").select("table_name").collect()]
    if failed:
        raise ValidationError(f"null keys in: {', '.join(failed)}")
    return report
