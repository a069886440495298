"""Reusable column expressions: time parsing, categories, weeks, rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH = dt.date(1970, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_time(c: str | Column = "date") -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse (UTC session); anything else is null."""
    return F.try_to_timestamp(col(c), F.lit(REVIEW_TIME_FORMAT))


def since(as_of: str, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days`` (the inclusive lower bound of a period)."""
    return dt.datetime.combine(dt.date.fromisoformat(as_of) - dt.timedelta(days=days), dt.time())


def on_or_after(c: str | Column, start: dt.datetime) -> Column:
    """``review_time(c) >= start``, plus an equivalent string bound on the raw column.

    Valid values are fixed-width digits, so the string order equals the time
    order; the extra string predicate is pushed into the Parquet scan and lets
    it skip row groups, while the parsed comparison stays the exact rule.
    """
    text = start.strftime("%Y-%m-%d %H:%M:%S")
    return (col(c) >= F.lit(text)) & (review_time(c) >= F.lit(start))


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def category_items(c: str | Column = "categories") -> Column:
    """Distinct trimmed non-empty comma-separated items, case kept; null stays null."""
    items = F.transform(F.split(col(c), ","), trim_ws)
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def week_start(day: str | Column) -> Column:
    """Start of the 7-day bucket counted from 1970-01-01 (buckets start on Thursdays)."""
    days = F.datediff(col(day), F.lit(EPOCH))
    return F.date_add(F.lit(EPOCH), (F.floor(days / 7) * 7).cast("int"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rounded(c: Column, digits: int) -> Column:
    """Half-up rounding of a decimal value (Spark's ``round``)."""
    return F.round(c, digits)
