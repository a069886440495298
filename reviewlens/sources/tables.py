"""Reading the service's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens import schemas
from reviewlens.session import path_exists, set_parsing_rules


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, optional: bool = False) -> DataFrame | None:
    """Read ``name`` under its fixed schema (when it has one).

    A missing required table raises ``FileNotFoundError``; a missing optional
    table gives ``None``.
    """
    set_parsing_rules(spark)
    path = table_path(folder, name)
    if not path_exists(spark, path):
        if optional:
            return None
        raise FileNotFoundError(path)
    reader = spark.read
    if name in schemas.TABLE_SCHEMAS:
        reader = reader.schema(schemas.TABLE_SCHEMAS[name])
    return reader.parquet(path)


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def reviewers(spark: SparkSession, folder: str, optional: bool = False) -> DataFrame | None:
    return read_table(spark, folder, "reviewers", optional=optional)


def scan_parquet(spark: SparkSession, path: str, partition_filter: str | None = None) -> DataFrame:
    """Read a (possibly partitioned) Parquet archive; ``partition_filter`` prunes folders."""
    df = spark.read.parquet(path)
    return df.where(partition_filter) if partition_filter else df
