"""Writes through connectors' data sources, on a small store that keeps documents by their id."""

import json

import pytest

from reviewlens.sinks.search import connector_upsert
from reviewlens.streaming.changelog import docstore_hook


@pytest.fixture
def store(spark, tmp_path):
    """Registers the data source ``kept_by_id`` and returns a function that reads its documents."""
    from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

    folder = str(tmp_path)

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.key = options.get("es.mapping.id", "_id")

        def write(self, rows):
            for row in rows:
                with open(f"{folder}/{row[self.key].replace('|', '-')}.json", "w") as file:
                    json.dump(row.asDict(), file, default=str)
            return WriterCommitMessage()

    class KeptById(DataSource):
        @classmethod
        def name(cls):
            return "kept_by_id"

        def writer(self, schema, overwrite):
            assert not overwrite
            return Writer(self.options)

    spark.dataSource.register(KeptById)
    return lambda: sorted((json.loads(path.read_text()) for path in tmp_path.glob("*.json")), key=str)


def test_repeated_batches_leave_no_double_documents(spark, store):
    rows = spark.createDataFrame([("2024-06-01", "b1", 3), ("2024-06-01", "b2", 1)], "day string, business_id string, n int")
    hook = docstore_hook("kept_by_id", {"collection": "daily"}, ["day", "business_id"])
    for _ in range(2):
        hook(rows, 0)
    hook(rows.limit(1).selectExpr("day", "business_id", "9 as n"), 1)
    assert [(d["_id"], d["n"]) for d in store()] == [("2024-06-01|b1", 9), ("2024-06-01|b2", 1)]


def test_search_connector_replaces_documents(spark, store):
    rows = spark.createDataFrame([("b1", 3), ("b2", 1)], "business_id string, n int")
    for add in (0, 1):
        connector_upsert(rows.selectExpr("business_id", f"n + {add} as n"), "stores", "business_id", fmt="kept_by_id")
    assert [(d["business_id"], d["n"]) for d in store()] == [("b1", 4), ("b2", 2)]
