"""Derivatives of web-archive responses: a metadata and a plain-text record for each page."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only a whole name counts (<svg-icon> is another element), and of these elements only <svg/> can close itself.
_DROPPED = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(script|style|noscript|template|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)",
    re.I | re.S,
)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|tr|ul|title)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"[ \t]*\r?\n[ \t]+")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

RECORDS = (
    "record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
    "block_digest string, source_digest string, http_status int, http_headers array<struct<name:string,value:string>>, content binary"
)
_SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("record_id", "type", "refers_to", "target_uri", "date", "content_type", "block_digest", "source_digest")]
    + [("http_status", pa.int32()), ("http_headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("content", pa.binary())]
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[int | None, list[tuple[str, str]], bytes]:
    """Status, headers and body of an HTTP response; a block without a status line is all body."""
    if not block.startswith(b"HTTP/"):
        return None, [], block
    head, *rest = _BLANK_LINE.split(block, maxsplit=1)
    lines = _FOLD.sub(" ", head.decode("iso-8859-1")).replace("\r\n", "\n").split("\n")
    status = re.match(r"HTTP/\S+ (\d{3})\b", lines[0])
    headers = [(name.strip().lower(), value.strip()) for name, colon, value in (line.partition(":") for line in lines[1:]) if colon]
    return int(status[1]) if status else None, headers, rest[0] if rest else b""


def decoded(body: bytes, content_type: str) -> str:
    """The page as text, by the header's character set, else the one that the page names, else UTF-8."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("ascii", "replace"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    page = _BLOCK.sub("\n", _DROPPED.sub(" ", page))
    lines = (" ".join(line.split()) for line in html.unescape(_TAG.sub("", page)).split("\n"))
    return "\n".join(line for line in lines if line)


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for k in range(batch.num_rows):
            source = {name: batch.column(name)[k].as_py() for name in ("record_id", "target_uri", "date", "block")}
            block = source["block"] or b""
            status, headers, body = split_response(block)
            kind = dict(headers).get("content-type", "")
            page = decoded(body, kind)
            title = _TITLE.search(page)
            about = {
                "title": " ".join(html.unescape(title[1]).split()) if title else None,
                "links": [html.unescape(next(filter(None, m), "")) for m in _LINK.findall(_DROPPED.sub(" ", page))],
                "content_length": len(body),
            }
            shared = {
                "refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"], "source_digest": digest(block),
                "http_status": status, "http_headers": [{"name": name, "value": value} for name, value in headers],
            }
            for name, mime, content in (("metadata", "application/json", json.dumps(about, ensure_ascii=False)), ("conversion", "text/plain", plain_text(page))):
                data = content.encode("utf-8", "replace")
                key = uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {source['record_id']} {shared['source_digest']}")
                rows.append(shared | {"record_id": f"<urn:uuid:{key}>", "type": name, "content_type": mime, "block_digest": digest(data), "content": data})
            if len(rows) >= 200:
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def derivatives(responses: DataFrame) -> DataFrame:
    """Derive a metadata and a conversion record from each response.

    Takes (record_id, target_uri, date, block), where block holds the HTTP response as archived.
    Returns two rows per response: `refers_to` is the response's record id, `source_digest` the digest
    of its block, and status and headers are those it was served with, repeated headers included. Metadata is JSON with the
    title, the links and the body's length; the conversion is the page's visible text. New record ids
    follow from the source, so a repeated task writes the same records. Null fields stay null, a null
    block counts as empty, and repeated responses give repeated records.
    """
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(_derived, RECORDS)


def warc_records(records: DataFrame) -> DataFrame:
    """Add each record's bytes as a WARC file holds them, ready to be written one after another.

    WARC has no fields for what a derived record's source was served with, so the source's digest and
    headers go into fields of their own; the headers as one JSON list, because fields can't repeat.
    """
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))).otherwise("")
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Target-URI", F.col("target_uri")), line("WARC-Date", F.col("date")), line("WARC-Block-Digest", F.col("block_digest")),
        line("Source-Digest", F.col("source_digest")), line("Source-HTTP-Headers", F.to_json("http_headers")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length("content")), F.lit("\r\n"),
    )
    return records.withColumn("record", F.concat(head.cast("binary"), F.col("content"), F.lit("\r\n\r\n").cast("binary")))
