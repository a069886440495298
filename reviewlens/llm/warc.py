"""Derivatives of web archives: metadata and plain text of captured pages.

Every response record of a WARC file gives two records that refer to it: one with the page's title and
links as JSON, and one with its text. Both carry the identifier, the address, the capture date and the
payload digest of their source, so they can be traced and checked without the original file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import map_batches, small_batches

VERSION = b"WARC/1.1"
#: Namespace of the identifiers that derived records get from the identifier of their source.
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:warc:derivative")
#: Beginnings of parts that readers don't see, and what ends each.
UNSEEN = re.compile(r"<!--|<(script|style|template|noscript)\b", re.I)
HEAD = re.compile(r"<(head)\b", re.I)
ENDS = {None: re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head", "title")}}
TITLE = re.compile(r"<title\b", re.I)
LINK = re.compile(r"<a\b", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
ADDRESS = re.compile(r"""\"([^\"]*)\"|'([^']*)'|([^\s>]+)""")
TAG = re.compile(r"</?([a-zA-Z!][^\s/>]*)")
#: Tags that begin a new line.
BREAKS = {"p", "div", *(f"h{i}" for i in range(1, 7)), "li", "ul", "ol", "tr", "table", "article", "section", "nav", "header", "footer",
          "blockquote", "pre", "br", "hr", "title"}
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

CHUNK = re.compile(rb"(?:\r\n)?([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
#: Window sizes to try for each compression: 47 finds gzip and zlib headers, -15 is for data without one.
WINDOWS = {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers(block: bytes) -> dict[str, str]:
    """Named fields of a header block in lower case; a folded line continues the one before it."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines()
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def joined_chunks(body: bytes) -> bytes:
    """The data of a chunked body; what does not fit that form stays as it is."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        if at == chunk.end():  # the last chunk is empty
            return b"".join(parts)
        parts.append(body[chunk.end():at])
    return b"".join(parts) + body[at:]


def decompressed(data: bytes, window: int) -> bytes | None:
    """What can be read of compressed data that may be cut or damaged; None if it is not compressed so."""
    parts, at, stream = [], 0, zlib.decompressobj(window)
    while at < len(data):
        block = data[at:at + 1024]
        try:
            parts.append(stream.decompress(block))
        except zlib.error:
            break
        at += len(block) - len(stream.unused_data)
        if stream.eof:  # another compressed part may follow
            stream = zlib.decompressobj(window)
    return b"".join(parts) if parts else None


def plain_body(http: dict[str, str], body: bytes) -> bytes:
    """``body`` without the chunks and the gzip or deflate compression that its HTTP fields name.

    Some archives store bodies decoded under their old fields, so a body that is not encoded stays as it is.
    """
    encodings = f"{http.get('content-encoding', '')},{http.get('transfer-encoding', '')}".lower().split(",")
    for encoding in reversed([e.strip() for e in encodings]):  # the last one applied is undone first
        if encoding == "chunked":
            body = joined_chunks(body)
        found = (decompressed(body, window) for window in WINDOWS.get(encoding, ()))
        body = next((plain for plain in found if plain is not None), body)
    return body


def parse_response(record: bytes | None) -> tuple[dict[str, str], dict[str, str], bytes] | None:
    """WARC fields, HTTP fields and decoded body of a response record; None for any other record or data."""
    if not record or not record.startswith(b"WARC/"):
        return None
    fields, _, rest = record.partition(b"\r\n\r\n")
    fields = headers(fields)
    if fields.get("warc-type") != "response" or not fields.get("warc-record-id"):
        return None
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isdecimal() else rest
    http, _, body = block.partition(b"\r\n\r\n")
    http = headers(http)
    return fields, http, plain_body(http, body)


def without(page: str, beginning: re.Pattern) -> str:
    """``page`` with a space for each part from a ``beginning`` to its end. One that never ends stays.

    Like all functions here that look for an end, it does so once: where there is none, no later part has one.
    """
    kept, done, at, endless = [], 0, 0, set()
    while start := beginning.search(page, at):
        name = start[1] and start[1].lower()
        end = None if name in endless else ENDS[name].search(page, start.end())
        if end:
            kept.append(page[done:start.start()])
            done = at = end.end()
        else:
            endless.add(name)
            at = start.end()
    return " ".join([*kept, page[done:]])


def title_of(page: str) -> str | None:
    start = TITLE.search(page)
    inside = page.find(">", start.end()) + 1 if start else 0
    end = ENDS["title"].search(page, inside) if inside else None
    return page[inside:end.start()] if end else None


def links_of(page: str) -> Iterator[str]:
    """The addresses of links, as written."""
    at, close = 0, 0
    while start := LINK.search(page, at):
        if close < start.end():
            close = page.find(">", start.end())
            close = len(page) if close < 0 else close
        href = HREF.search(page, start.end(), close)
        address = ADDRESS.match(page, href.end()) if href else None
        if address:
            yield next(filter(None, address.groups()), "")
        at = address.end() if address else close


def page_text(page: str) -> str:
    """The text that a reader of the page sees, a line for each block of it."""
    page = without(without(page, UNSEEN), HEAD)
    parts, done = [], 0
    while tag := TAG.search(page, done):
        close = page.find(">", tag.end())
        if close < 0:
            break
        parts += [page[done:tag.start()], "\n" if tag[1].lower() in BREAKS else ""]
        done = close + 1
    lines = (" ".join(line.split()) for line in html.unescape("".join([*parts, page[done:]])).split("\n"))
    return "\n".join(line for line in lines if line)


def derived_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple:
    """A record of ``kind`` that refers to its source: the columns of ``build_derivatives``."""
    source_id = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(NAMESPACE, kind + source_id)}>"
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id,
              "WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date"),
              "WARC-Refers-To-Payload-Digest": source.get("warc-payload-digest"), "WARC-Block-Digest": digest(block),
              "Content-Type": content_type, "Content-Length": str(len(block))}
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None)]
    return (record_id, kind, source_id, source.get("warc-target-uri"), source.get("warc-date"), source.get("warc-payload-digest"),
            fields["WARC-Block-Digest"], json.dumps(source, ensure_ascii=False, sort_keys=True),
            b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n")


def derivatives(record: bytes | None) -> list[tuple]:
    parsed = parse_response(record)
    if parsed is None:
        return []
    source, http, body = parsed
    named = CHARSET.search(http.get("content-type", "")) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:  # a character set that does not exist
        page = body.decode("utf-8", "replace")
    seen = without(page, UNSEEN)
    title = title_of(seen)
    metadata = {"title": None if title is None else " ".join(html.unescape(title).split()), "http": http,
                "links": [absolute(source.get("warc-target-uri", ""), html.unescape(link)) for link in links_of(seen)]}
    return [derived_record("metadata", source, "application/json", json.dumps(metadata, ensure_ascii=False).encode()),
            derived_record("conversion", source, "text/plain; charset=utf-8", page_text(page).encode("utf-8", "replace"))]


def absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # a malformed address stays as it is
        return link


COLUMNS = {"record_id": pa.string(), "warc_type": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
           "warc_date": pa.string(), "source_payload_digest": pa.string(), "block_digest": pa.string(),
           "source_headers": pa.string(), "record": pa.binary()}


def build_derivatives(records: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response in the binary column ``record``.

    Returns record_id, warc_type, refers_to, target_uri, warc_date, source_payload_digest, block_digest,
    source_headers (JSON) and record, which holds the whole new record as it stands in a WARC file.
    Records of other types, nulls and data that is no WARC record give nothing. An empty page gives both
    records, the second without text. Identifiers follow from those of the sources, so a repeated row
    gives the same records again. Other columns are ignored.
    """
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [row for record in batch["record"] for row in derivatives(record.as_py())]
            columns = zip(*rows) if rows else [[]] * len(COLUMNS)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, COLUMNS.values())], list(COLUMNS))

    schema = ", ".join(f"{name} {'binary' if name == 'record' else 'string'}" for name in COLUMNS)
    return map_batches(records.select(F.col("record").cast("binary")), built, schema)
