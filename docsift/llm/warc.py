"""Derivative WARC records: metadata and plain text made from archived responses.

Each response record gives a ``metadata`` record with its status, source
headers and digests, and a ``conversion`` record with the page's text. Both
name the response in ``WARC-Refers-To`` and each other in
``WARC-Concurrent-To``. Identifiers derive from the response's own, so a
repeated task writes the same records again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from docsift.llm.common import prepare, slices
from docsift.llm.main_text import whole_text

Headers = list[tuple[str, str]]

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_META_CHARSET = re.compile(rb"<meta[^>]{0,200}?charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_COLUMNS = ("record_type", "record_id", "refers_to", "target_uri", "block_digest", "record")


@dataclass(frozen=True)
class Record:
    version: str
    headers: Headers
    block: bytes

    def get(self, name: str, default: str | None = None) -> str | None:
        return next((v for k, v in self.headers if k.lower() == name.lower()), default)


def _headers(raw: bytes) -> tuple[str, Headers]:
    """The first line and the fields of a header; folded lines are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", raw).decode("utf-8", "replace").splitlines() or [""]
    return first, [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in lines) if colon]


def parse_record(raw: bytes) -> Record:
    """Read one record; raises ``ValueError`` when it isn't one or is cut short."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    record = Record(version, headers, rest)
    length = record.get("Content-Length", "")
    if not gap or not version.startswith("WARC/") or not length.isdecimal() or len(rest) < int(length):
        raise ValueError("not a whole WARC record")
    return Record(version, headers, rest[:int(length)])


def write_record(headers: Headers, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while m := re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r?\n").match(body, at):
        size = int(m[1], 16)
        out.append(body[m.end():m.end() + size])
        at = m.end() + size
        if not size:
            break
    return b"".join(out)


def http_response(block: bytes) -> tuple[str, Headers, str]:
    """Status line, headers and decoded text of an HTTP response.

    A body that can't be decompressed is read as it stands, and bytes that
    don't fit the character set are replaced.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    status, headers = _headers(head)
    fields = {k.lower(): v for k, v in headers}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _unchunked(body) or body
    try:
        if "gzip" in fields.get("content-encoding", "").lower():
            body = gzip.decompress(body)
        elif "deflate" in fields.get("content-encoding", "").lower():
            body = zlib.decompress(body)
    except (OSError, EOFError, zlib.error):
        pass
    told = _CHARSET.search(fields.get("content-type", ""))
    meta = _META_CHARSET.search(body[:4096])
    name = told[1] if told else meta[1].decode("ascii", "replace") if meta else "utf-8"
    try:
        return status, headers, body.decode(name, "replace")
    except LookupError:
        return status, headers, body.decode("utf-8", "replace")


def derivatives(raw: bytes | None) -> list[tuple[str, str | None, str | None, str | None, str | None, bytes | None]]:
    """The derived records of one archived record, as rows of ``record_type, record_id, refers_to, target_uri,
    block_digest, record``.

    Records other than responses give none. Null, torn and foreign bytes give
    one row of type ``unreadable``.
    """
    try:
        source = parse_record(raw or b"")
    except ValueError:
        return [("unreadable", None, None, None, None, None)]
    if source.get("WARC-Type") != "response":
        return []
    refers_to = source.get("WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(raw))}>"
    target, date = source.get("WARC-Target-URI", ""), source.get("WARC-Date", "")
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
             for kind in ("metadata", "conversion")}
    status, headers, page = http_response(source.block)
    payload = source.block.partition(b"\r\n\r\n")[2]
    fields = [("source-status", status), ("source-block-digest", source.get("WARC-Block-Digest") or digest(source.block)),
              ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(payload)),
              *[("source-record-header", f"{k}: {v}") for k, v in source.headers],
              *[("source-http-header", f"{k}: {v}") for k, v in headers]]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode()),
              "conversion": ("text/plain; charset=utf-8", whole_text(page).encode("utf-8", "replace"))}
    out = []
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        content, block = blocks[kind]
        sum_ = digest(block)
        record = write_record([
            ("WARC-Type", kind), ("WARC-Record-ID", names[kind]), ("WARC-Refers-To", refers_to),
            ("WARC-Concurrent-To", names[other]), ("WARC-Target-URI", target), ("WARC-Date", date),
            ("WARC-Block-Digest", sum_), ("Content-Type", content)], block)
        out.append((kind, names[kind], refers_to, target, sum_, record))
    return out


def build_derivatives(records: DataFrame, record: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`derivatives` for every row of ``records``, after its ``keep`` columns.

    Repeated rows give repeated records with the same identifiers. ``keep``
    columns must not be named like the result's own.
    """
    prepare(records.sparkSession)
    rows = records.select(*keep, records[record].alias("_raw"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
                       + [f"{c} string" for c in _COLUMNS[:-1]] + ["record binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_raw"):
            made = [(i, *d) for i, raw in enumerate(batch.column("_raw").to_pylist()) for d in derivatives(raw)]
            if made:
                row, *columns = zip(*made)
                types = [pa.string()] * (len(_COLUMNS) - 1) + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [*[c.take(pa.array(row)) for c in batch.columns[:-1]],
                     *[pa.array(c, t) for c, t in zip(columns, types)]], [*batch.schema.names[:-1], *_COLUMNS])

    return rows.mapInArrow(run, schema)
