"""JSON that is not quite right, made up for the tests: dumps, messages and API bodies must agree on it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens import schemas
from reviewlens.sources import api, json_lines, messages

GOOD = {
    '{"review_id":"a","stars":4}': ("a", 4.0),
    ' {"review_id":"12","stars":4.0} ': ("12", 4.0),
    '{"review_id":12,"stars":"4"}': (None, None),
    '{"review_id":true,"stars":1}': (None, 1.0),
    '{"review_id":{"k":"v"},"stars":1}': (None, 1.0),
    '{"review_id":"{\\"k\\": 1}","stars":1}': ('{"k": 1}', 1.0),
    '{"review_id":"true"}': ("true", None),
    '{"useful":NaN,"review_id":"n"}': ("n", None),
    "{}": (None, None),
    '\n\t{"review_id":"line","stars":5}\r\n': ("line", 5.0),
    '{"review_id":"n","stars":"NaN"}': ("n", None),
    '{"review_id":"i","stars":"Infinity"}': ("i", None),
    '{"review_id":"x","review_id":"y"}': ("y", None),
}
BAD = ['{"review_id":"a"} xyz', '{"review_id":"a"}{"review_id":"b"}', '{"review_id":"a"},{"review_id":"b"}', "{'review_id':'a'}",
       '{"review_id":"a"}]', '{"review_id":"a"', '"text"', "12", "[1]x", "null", '{"review_id":"a",}']


def test_dump_lines(spark):
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate([*GOOD, *BAD])], "file_name string, line_number long, line string")
    rows = json_lines.tolerant_json_scan(lines).collect()
    assert {r.line_number: (r.review_id, r.stars) for r in rows} == dict(enumerate(GOOD.values()))
    assert {r.kind: r.lines for r in json_lines.line_report(lines).collect()} == {"good": len(GOOD), "malformed": len(BAD)}


def test_messages_and_cut_characters(spark):
    cut = '{"review_id":"café'.encode()[:-1]
    values = [*(t.encode() for t in [*GOOD, *BAD]), cut, b'{"review_id":"\xff"}', b'[{"review_id":"x"},1,{"review_id":"y"}] z',
              b'["{\\"review_id\\":\\"text\\"}"]', b'[[{"review_id":"deep"}]]', b'[{"review_id":"x"},1,{"review_id":5}]']
    stamp = dt.datetime(2024, 1, 1)
    landed = spark.createDataFrame([("review", 0, i, stamp, bytearray(v)) for i, v in enumerate(values)], schemas.MESSAGE)
    got = {(r.offset, r.position): (r.review_id, r.stars) for r in messages.decode_records(landed).collect()}
    last = len(values) - 1
    assert got == {**{(i, 0): v for i, v in enumerate(GOOD.values())}, (last, 0): ("x", None), (last, 2): (None, None)}


@pytest.mark.parametrize("body, documents", [('[{"event_id":"e"}] tail', 0), ('{"event_id":"e"} tail', 0), ('{"event_id":7}', 1)])
def test_api_bodies(spark, body, documents):
    payloads = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "u", 200, body)],
                                     "request_id long, fetched_at timestamp, endpoint string, status_code int, body string")
    assert api.ingest_api_payloads(payloads).where(F.col("event_id").isNull()).count() == documents
    assert api.skipped_payloads(payloads).count() == 1 - documents
