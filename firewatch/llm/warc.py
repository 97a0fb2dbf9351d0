"""Derived records for web archives.

For each archived response two records are made: a metadata record with the
server's headers and facts about the page, and a conversion record with its
plain text, if it has any. Both refer to the response they come from and keep its address,
date and payload digest, so a text can be traced back to the bytes it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from firewatch.llm.htmltree import PageReader

CRLF = b"\r\n"
VERSION = b"WARC/1.1"


def digest(content: bytes) -> str:
    """SHA-1 in the form that archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(headers: dict[str, str], content: bytes) -> bytes:
    """A record as bytes. Content-Length and the block digest are added."""
    headers = headers | {"WARC-Block-Digest": digest(content), "Content-Length": str(len(content))}
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items())]
    return CRLF.join(lines) + CRLF * 2 + content + CRLF * 2


def read_headers(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and headers, names in lower case; of repeated names the last counts."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and content of one record; a cut-off record gives what is there."""
    head, _, rest = record.partition(CRLF * 2)
    _, headers = read_headers(head)
    length = headers.get("content-length", "")
    return headers, rest[: int(length)] if length.isdigit() else rest


def _without_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks; a cut-off one gives what is there."""
    parts, at = [], 0
    while size := re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n").match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end() : at])
        if at == size.end():
            break
    return b"".join(parts) if parts else body


def _inflated(body: bytes, window: int) -> bytes:
    """Decompressed content, of all parts that follow each other; a damaged one gives what is there."""
    parts = []
    while body:
        reader = zlib.decompressobj(window)
        try:
            parts.append(reader.decompress(body))
        except zlib.error:
            break
        body = reader.unused_data
    return b"".join(parts)


def sent_content(payload: bytes, server: dict[str, str]) -> bytes | None:
    """The payload without the encodings that the server's headers name, or None
    where one isn't known. Crawlers may have removed them already."""
    if "chunked" in server.get("transfer-encoding", "").lower():
        payload = _without_chunks(payload)
    for coding in reversed(re.findall(r"[\w-]+", server.get("content-encoding", "").lower())):
        if coding in ("gzip", "x-gzip"):
            payload = _inflated(payload, 31) if payload[:2] == b"\x1f\x8b" else payload
        elif coding == "deflate":
            payload = _inflated(payload, 15) or _inflated(payload, -15) or payload
        elif coding != "identity":
            return None
    return payload


def is_text(content_type: str) -> bool:
    return re.match(r"\s*(text/|application/([\w.-]+\+)?(xml|json|xhtml|javascript))", content_type, re.I) is not None


class _PlainText(PageReader):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []

    def block(self, text: str) -> None:
        self.blocks.append(text)


def plain_text(payload: bytes, content_type: str) -> str:
    """All readable text of a page, one block per line."""
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    if "html" not in content_type.lower():
        return text
    page = _PlainText()
    page.read(text)
    return "\n".join(page.blocks)


def derive(response: bytes | None) -> list[tuple[str, str, dict[str, str], bytes]]:
    """(type, id, headers, content) of the records made from one response record.

    Content that isn't text, or is encoded in an unknown way, has no conversion
    record. Ids follow from the response's id, so a rerun makes the same ones. Anything
    but a response record with an id gives none.
    """
    headers, content = read_record(response or b"")
    source = headers.get("warc-record-id", "")
    if headers.get("warc-type") != "response" or not source:
        return []
    head, _, payload = content.partition(CRLF * 2)
    status, server = read_headers(head)
    linked = {"WARC-Refers-To": source}
    for name, key in (("WARC-Target-URI", "warc-target-uri"), ("WARC-Date", "warc-date")):
        linked |= {name: headers[key]} if key in headers else {}
    payload_digest = headers.get("warc-payload-digest") or digest(payload)
    content_type = server.get("content-type") or "text/html"
    readable = sent_content(payload, server) if is_text(content_type) else None
    text = None if readable is None else plain_text(readable, content_type)
    facts = {"http-status": (status.split() + ["", ""])[1], "payload-digest": payload_digest,
             "payload-length": str(len(payload))}
    facts |= {} if text is None else {"text-length": str(len(text))}
    fields = "".join(f"{k}: {v}\r\n" for k, v in (facts | {f"http-header-{k}": v for k, v in server.items()}).items())
    out = []
    for kind, content_type, body in (("metadata", "application/warc-fields", fields), ("conversion", "text/plain; charset=utf-8", text)):
        if body is None:
            continue
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        own = {"WARC-Type": kind, "WARC-Record-ID": record_id, **linked, "Content-Type": content_type}
        if kind == "conversion":
            own["WARC-Source-Payload-Digest"] = payload_digest
        out.append((kind, record_id, own, body.encode("utf-8", "replace")))
    return out


def derive_records(responses: DataFrame, record_column: str = "record") -> DataFrame:
    """Rows for each response: a metadata record and, for text, a conversion record.

    Columns: those of ``responses`` except the record, then ``record_type``,
    ``record_id``, ``refers_to``, ``target_uri``, ``payload_digest``, ``content``
    and ``record``, the whole record in archive format. Concatenated, the
    records are a valid archive file. Columns of ``responses`` that have one of
    these names give way to the new ones.
    """
    added = ["record_type", "record_id", "refers_to", "target_uri", "payload_digest", "content"]
    rest = [f for f in responses.schema.fields if f.name not in (record_column, *added, "record")]
    responses = responses.select(record_column, *(f"`{f.name}`" for f in rest))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sources = [], []
            for i, response in enumerate(batch.column(0).to_pylist()):
                for kind, record_id, headers, content in derive(response):
                    source_digest = headers.get("WARC-Source-Payload-Digest")
                    rows.append((kind, record_id, headers["WARC-Refers-To"], headers.get("WARC-Target-URI"), source_digest,
                                 content.decode(), write_record(headers, content)))
                    sources.append(i)
            kept = batch.take(pa.array(sources, pa.int64())).drop_columns([record_column])
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.string()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(c, t) for c, t in zip(columns, types))], [*kept.schema.names, *added, "record"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"{c} string" for c in added] + ["record binary"]
    return responses.mapInArrow(build, ", ".join(schema))
