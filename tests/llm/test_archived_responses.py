"""Archived responses as servers send them: compressed, in chunks, or no text. The pages are made up."""

import gzip
import zlib

import pytest

from firewatch.llm import warc

PAGE = "<p>Grüße aus dem Archiv</p>".encode() * 50
TEXT = "\n".join(["Grüße aus dem Archiv"] * 50)


def chunked(body):
    parts = [body[i : i + 100] for i in range(0, len(body), 100)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\nTrailer: x\r\n\r\n"


def response(headers, body):
    own = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://example.org/"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return warc.write_record(own, f"HTTP/1.1 200 OK\r\n{head}\r\n".encode() + body)


def derived(headers, body):
    return {kind: content.decode() for kind, _, _, content in warc.derive(response(headers, body))}


@pytest.mark.parametrize("headers, body", [
    ({}, PAGE),
    ({"Content-Encoding": "gzip"}, gzip.compress(PAGE)),
    ({"Content-Encoding": "gzip"}, gzip.compress(PAGE[:81]) + gzip.compress(PAGE[81:])),
    ({"Content-Encoding": "gzip"}, PAGE),  # already decoded by the crawler
    ({"Content-Encoding": "deflate"}, zlib.compress(PAGE)),
    ({"Content-Encoding": "deflate"}, zlib.compress(PAGE)[2:-4]),
    ({"Transfer-Encoding": "chunked"}, chunked(PAGE)),
    ({"Transfer-Encoding": "chunked"}, PAGE),
    ({"Transfer-Encoding": "chunked", "Content-Encoding": "gzip"}, chunked(gzip.compress(PAGE))),
])
def test_text_is_read_from_encoded_content(headers, body):
    assert derived(headers | {"Content-Type": "text/html; charset=utf-8"}, body)["conversion"] == TEXT


def test_a_cut_off_body_gives_what_is_there():
    text = derived({"Content-Type": "text/html", "Content-Encoding": "gzip"}, gzip.compress(PAGE)[:-12])["conversion"]
    assert text and TEXT.startswith(text.rpartition("\n")[0])


@pytest.mark.parametrize("headers", [{"Content-Type": "image/png"}, {"Content-Type": "text/html", "Content-Encoding": "unheard-of"}])
def test_what_is_no_readable_text_has_only_metadata(headers):
    assert list(derived(headers, b"\x89PNG\x00")) == ["metadata"]


def test_columns_with_names_of_the_result_give_way(spark):
    rows = [(7, "mine", bytes(response({"Content-Type": "text/plain"}, b"a\r\n\r\nb")), 1), (8, None, None, 2)]
    table = spark.createDataFrame(rows, "record int, content string, raw binary, `odd name` int")
    got = warc.derive_records(table, "raw").collect()
    assert [(r["odd name"], r.record_type) for r in got] == [(1, "metadata"), (1, "conversion")]
    assert got[1].content == "a\r\n\r\nb" and bytes(got[1].record).startswith(b"WARC/")
    assert warc.derive_records(table.limit(0), "raw").isEmpty()
