"""Derived WARC records, on responses made up for the test."""

import gzip
import json
import time
import zlib

import pytest

from reviewlens.llm import warc

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><script>var t="</p>";</script>
<p>One <b>bo</b>ld&nbsp;word<br>2 &lt; 3</p><!-- no --><a href="/x?a=1&amp;b=2">to x</a> <a href='http://[bad'>bad</a></body></html>"""


def response(body, *more, kind="response", charset="utf-8", http=""):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Long: a\r\n b\r\n{http}\r\n".encode() + body
    fields = [f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2024-01-01T00:00:00Z",
              "WARC-Target-URI: http://e.org/a", "WARC-Payload-Digest: sha1:ABC", f"Content-Length: {len(block)}", *more]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def parts(record):
    head, _, block = record.partition(b"\r\n\r\n")
    fields = warc.headers(head)
    assert int(fields["content-length"]) == len(block) - 4 and fields["warc-block-digest"] == warc.digest(block[:-4])
    return fields, block[:-4].decode()


def test_both_records_refer_to_their_source(spark):
    rows = [(response(PAGE.encode()), 1)] * 2 + [(None, 2), (b"junk", 3), (response(b"", kind="request"), 4)]
    out = warc.build_derivatives(spark.createDataFrame(rows, "record binary, warc_type int")).collect()
    assert len(out) == 4 and len({r.record_id for r in out}) == 2
    for row in out:
        fields, block = parts(row.record)
        assert fields["warc-refers-to"] == row.refers_to == "<urn:uuid:1>" and fields["warc-target-uri"] == "http://e.org/a"
        assert row.source_payload_digest == fields["warc-refers-to-payload-digest"] == "sha1:ABC"
        assert json.loads(row.source_headers)["warc-date"] == row.warc_date == fields["warc-date"]
        if row.warc_type == "conversion":
            assert block == "One bold word\n2 < 3\nto x bad"
        else:
            page = json.loads(block)
            assert page["title"] == "A & B" and page["links"] == ["http://e.org/x?a=1&b=2", "http://[bad"] and page["http"]["x-long"] == "a b"


def test_odd_pages():
    (_, meta), (_, text) = ((parts(r[-1])) for r in warc.derivatives(response(b"")))
    assert json.loads(meta)["title"] is None and text == ""
    latin = warc.derivatives(response("<p>été".encode("latin-1"), charset="latin-1"))
    assert parts(latin[1][-1])[1] == "été"
    assert parts(warc.derivatives(response("<p>é".encode(), charset="no-such"))[1][-1])[1] == "é"
    assert parts(warc.derivatives(response(b"x <" + b"a" * 200_000))[1][-1])[1].startswith("x <aaa")


@pytest.mark.parametrize("part", ["<a ", "<a href=x ", "<a href=\"", "<script", "<script>", "<!--", "<title>", "<title", "<p ", "</head", "<head>", "&lt;", "<"])
def test_unclosed_parts_take_linear_time(part):
    start = time.process_time()
    warc.derivatives(response((part * (1_000_000 // len(part))).encode()))
    assert time.process_time() - start < 3


def test_unclosed_parts_are_text():
    page = "<p>a <!-- b <script>c<p>d</p><title>e"
    (_, meta), (_, text) = (parts(r[-1]) for r in warc.derivatives(response(page.encode())))
    assert text.split() == ["a", "c", "d", "e"] and json.loads(meta)["title"] is None


def chunked(body):
    pieces = [body[at:at + 50] for at in range(0, len(body), 50)]
    return b"".join(b"%X;x=y\r\n%b\r\n" % (len(piece), piece) for piece in pieces) + b"0\r\n\r\n"


RAW = zlib.compress(PAGE.encode())[2:-4]
CHUNKED, GZIP, DEFLATE = "Transfer-Encoding: chunked\r\n", "Content-Encoding: gzip\r\n", "Content-Encoding: deflate\r\n"


@pytest.mark.parametrize("http, body", [
    (CHUNKED, chunked(PAGE.encode())), (GZIP, gzip.compress(PAGE.encode())), (DEFLATE, zlib.compress(PAGE.encode())), (DEFLATE, RAW),
    (GZIP + CHUNKED, chunked(gzip.compress(PAGE[:99].encode()) + gzip.compress(PAGE[99:].encode()))),
    (GZIP + CHUNKED, PAGE.encode()), (DEFLATE, PAGE.encode()), (GZIP, gzip.compress(PAGE.encode())[:-8])])
def test_encoded_pages_read_like_plain_ones(http, body):
    (_, meta), (_, text) = (parts(r[-1]) for r in warc.derivatives(response(body, http=http)))
    assert text == "One bold word\n2 < 3\nto x bad"
    assert json.loads(meta)["title"] == "A & B" and len(json.loads(meta)["links"]) == 2


def test_compressed_empty_page():
    assert parts(warc.derivatives(response(gzip.compress(b""), http=GZIP))[1][-1])[1] == ""


def test_no_records(spark):
    assert warc.build_derivatives(spark.createDataFrame([], "record binary")).count() == 0
