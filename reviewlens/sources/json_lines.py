"""JSON-lines review dumps: strict and tolerant readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens import schemas

BOM = "﻿"


def scan_json(spark: SparkSession, path: str, schema: T.StructType = schemas.REVIEW) -> DataFrame:
    """JSON lines under a fixed schema (the plain reader)."""
    return spark.read.schema(schema).json(path)


OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
OBJECT = "map<string,variant>"
NUMBERS = r"^(BIGINT|DOUBLE|DECIMAL.*)$"


def parse_whole(text: Column) -> Column:
    """``text`` as one JSON value; null if it is broken or anything else stands beside it.

    The parser stops after the first value, so the text is put into an array before a null: only a
    single value then gives exactly two elements.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(T.VariantType()), OPTIONS)
    return F.when(F.size(pair) == 2, F.get(pair, F.lit(0)))


def as_object(value: Column) -> Column:
    """The fields of a JSON object by name; null for any other value."""
    return F.try_variant_get(value, "$", OBJECT)


def typed_fields(record: Column, schema: T.StructType) -> list[Column]:
    """The fields of a JSON object as columns of ``schema``; null where absent or of another JSON type.

    Numbers in quotes are text, and a fraction is no whole number.
    """
    def field(f: T.StructField) -> Column:
        value = F.try_element_at(record, F.lit(f.name))
        kind = F.schema_of_variant(value)
        fits = (kind == "STRING" if isinstance(f.dataType, T.StringType)
                else kind.rlike(NUMBERS) if isinstance(f.dataType, T.DoubleType) else kind == "BIGINT")
        return F.when(fits, F.try_variant_get(value, "$", f.dataType.simpleString())).alias(f.name)

    return [field(f) for f in schema.fields]


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and surrounding white space (CR included)."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), r"^\s+|\s+$", "")


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``kind`` ('good', 'blank', 'malformed') and the fields of the object, ``record``, to raw lines."""
    text = clean_line(F.col(line_col))
    parsed = lines.withColumn("record", as_object(parse_whole(text)))
    return parsed.withColumn("kind", F.when(F.col("record").isNotNull(), "good").when(text == "", "blank").otherwise("malformed"))


def tolerant_json_scan(lines: DataFrame, schema: T.StructType = schemas.REVIEW) -> DataFrame:
    """Good records of raw JSON lines with their file and line number; repeats stay."""
    good = classify_lines(lines).where(F.col("kind") == "good")
    return good.select("file_name", "line_number", *typed_fields(F.col("record"), schema))


def line_report(lines: DataFrame) -> DataFrame:
    """Counts of good, blank and malformed lines (one row each)."""
    return classify_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines kept apart with their file and line number."""
    return classify_lines(lines).where(F.col("kind") == "malformed").select("file_name", "line_number", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of JSON-lines files with file_name and 1-based line_number.

    Files are read as splittable text. Each split knows its file and start
    offset (the ``_metadata`` columns), so a line's number is the number of
    lines in earlier splits of its file (a small per-split count table) plus
    its position inside the split. No file is read whole by one task.
    """
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq"))
    per_block = raw.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1))
    offsets = per_block.select("file_name", "block", F.coalesce(earlier, F.lit(0)).alias("offset"))
    in_block = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("seq"))
    return (raw.withColumn("pos", in_block).join(offsets, ["file_name", "block"])
               .select("file_name", (F.col("offset") + F.col("pos")).cast("long").alias("line_number"),
                       F.col("value").alias("line")))


def load_json_tables(spark: SparkSession, business_path: str, review_path: str,
                     user_path: str | None = None) -> dict[str, DataFrame | None]:
    """The three tables from JSON lines under fixed schemas.

    A missing business or review file raises; a missing user file gives None.
    """
    from reviewlens.session import path_exists

    for required in (business_path, review_path):
        if not path_exists(spark, required):
            raise FileNotFoundError(required)
    users = None
    if user_path and path_exists(spark, user_path):
        users = scan_json(spark, user_path, schemas.USER)
    return {"businesses": scan_json(spark, business_path, schemas.BUSINESS),
            "reviews": scan_json(spark, review_path, schemas.REVIEW), "reviewers": users}
