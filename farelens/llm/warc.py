"""Web archive derivatives: metadata and plain text linked to the responses.

Every archived response yields a metadata record and, if its payload is text, a
conversion record with the page's plain text.  Both name the response in
``WARC-Refers-To``, keep its address and date and carry digests of their own
block; the metadata record keeps the source's headers and digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.html_text import text_blocks

VERSION = "WARC/1.1"
RECORD = T.StructType([T.StructField(n, T.StringType()) for n in (
    "record_id", "warc_type", "refers_to", "target_uri", "warc_date", "content_type", "source_block_digest", "source_payload_digest",
    "block_digest", "title", "content")])

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def header_fields(lines: bytes) -> list[tuple[str, str]]:
    """All header fields in order, names lower-cased; folded lines join the one before."""
    text = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    parts = [line.partition(":") for line in re.split(r"\r?\n", text)[1:]]
    return [(name.strip().lower(), value.strip()) for name, colon, value in parts if colon]


def headers(lines: bytes) -> dict[str, str]:
    """Fields by name for lookups; of repeated ones the first counts."""
    return dict(reversed(header_fields(lines)))


def _split(data: bytes) -> tuple[bytes, bytes]:
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[:found.start()], data[found.end():]) if found else (data, b"")


def _dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while found := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r?\n").match(body, at):
        size = int(found[1], 16)
        if not size:
            break
        out.append(body[found.end():found.end() + size])
        at = found.end() + size + (2 if body[found.end() + size:found.end() + size + 2] == b"\r\n" else 1)
    return b"".join(out) if out else body


def payload_text(http: dict[str, str], body: bytes) -> str:
    """The payload as text: transfer and content coding undone, then decoded by
    the declared character set or else as UTF-8."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _dechunked(body)
    coding = http.get("content-encoding", "").lower()
    try:
        body = gzip.decompress(body) if "gzip" in coding else zlib.decompress(body) if "deflate" in coding else body
    except (OSError, EOFError, zlib.error):
        pass  # archives often store the decoded payload under the old header
    named = _CHARSET.search(http.get("content-type", "")) or _CHARSET.search(body[:2048].decode("ascii", "ignore"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes) -> list[tuple]:
    """The derived records of one archived record; none if it is no response."""
    head, block = _split(record)
    source = headers(head)
    if source.get("warc-type", "").lower() != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block
    start, body = _split(block)
    http = headers(start)
    kind = http.get("content-type", "").split(";")[0].strip().lower()
    origin, address, date = source["warc-record-id"], source.get("warc-target-uri"), source.get("warc-date")
    own, payload = source.get("warc-block-digest") or digest(block), source.get("warc-payload-digest") or digest(body)
    out, title = [], None

    def add(warc_type: str, content_type: str, content: str) -> None:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} of {origin}')}>"  # a rerun gives the same names
        out.append((name, warc_type, origin, address, date, content_type, own, payload, digest(content.encode("utf-8", "replace")), title, content))

    if kind.startswith("text/") or kind in ("application/xhtml+xml", ""):
        page = payload_text(http, body)
        if kind in ("text/html", "application/xhtml+xml", ""):
            found = _TITLE.search(page)
            title = " ".join(html.unescape(found[1]).split()) if found else None
            page = "\n".join(b.text() for b in text_blocks(page))
        add("conversion", "text/plain", page)
    status = start.split(b"\r\n")[0].split(b"\n")[0].decode("utf-8", "replace")
    fields = [("http-status", status), *((f"http-{n}", v) for n, v in header_fields(start)), *header_fields(head)]
    add("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields))
    return out


def derived_records(archive: DataFrame, record_col: str = "record") -> DataFrame:
    """The columns of ``archive`` but the record itself, with one row (columns of
    ``RECORD``) per derived record.  ``record_col`` holds whole WARC records as
    bytes.  NULL and malformed records and those of other types derive nothing;
    columns of ``archive`` named like a derived one give way to it."""

    @F.arrow_udf(T.ArrayType(RECORD))
    def derived(records: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(f.name, pa.string()) for f in RECORD]))
        return pa.array([[dict(zip(RECORD.fieldNames(), row)) for row in derive(r.as_py() or b"")] for r in records], kind)

    others = [c for c in archive.columns if c != record_col and c not in RECORD.fieldNames()]
    return archive.select(*others, F.explode(derived(record_col)).alias("__r")).select(*others, "__r.*")


def record_text(row_prefix: str = "") -> Column:
    """A derived record in the archive format, without the blank lines after it."""
    def line(name: str, column: str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.col(row_prefix + column), F.lit("\r\n")), F.lit(""))

    return F.concat(F.lit(VERSION + "\r\n"), line("WARC-Type", "warc_type"), line("WARC-Record-ID", "record_id"), line("WARC-Refers-To", "refers_to"),
                    line("WARC-Target-URI", "target_uri"), line("WARC-Date", "warc_date"), line("WARC-Block-Digest", "block_digest"),
                    line("Content-Type", "content_type"), F.lit("Content-Length: "), F.octet_length(row_prefix + "content").cast("string"),
                    F.lit("\r\n\r\n"), F.col(row_prefix + "content"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as compressed archive files, one per partition."""
    records.select(record_text().alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
