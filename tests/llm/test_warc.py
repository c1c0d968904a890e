"""Test derived WARC records. All responses, including the malformed ones, are synthetic."""

import gzip
import json
import time
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import records
from pagetide.llm.markup import parse_html
from pagetide.llm.records import (
    compute_digest,
    format_record,
    parse_message,
    parse_record,
)
from pagetide.llm.warc import derive_records, read_archives, write_archives
from tests.llm.support import generate_text, with_colliding_columns
from tests.support import to_multiset

HTML = """<!DOCTYPE html><title>A &amp; B</title><meta name=robots content='no > index'>
<script>var end = "</p>";</script><!-- <p>hidden</p> --><P>One <b>bo</b>ld
line<br>1 < 2 &lt;b&gt; <A HREF="/x?a=1&amp;b=2">é</A></p><img src=logo.png>"""


def make_http_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def make_warc_response(index, body, *headers, kind="response", digest=None):
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{index}>"),
        ("WARC-Date", "2025-03-07T10:00:00Z"),
        ("WARC-Target-URI", f"http://a.example/{index}"),
        ("WARC-Payload-Digest", digest or compute_digest(body)),
    ]
    return format_record(fields, make_http_response(body, *headers))


def archive(spark, sources):
    return spark.createDataFrame(
        list(enumerate(sources)), "number long, record binary"
    ).coalesce(2)


def test_parse_html_extracts_visible_text_and_metadata():
    page = parse_html(HTML)
    assert (page.title, page.text) == ("A & B", "One bold line\n1 < 2 <b> é")
    assert page.metas == [{"name": "robots", "content": "no > index"}]
    assert [link["url"] for link in page.links] == ["/x?a=1&b=2", "logo.png"]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "<a b=c", "&#1", "9"]
)
def test_parses_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_html("&#" + piece * 200_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;#\0", "a", "meta", "title", "!--", "href", "x41"])
    )
)
def test_parse_html_does_not_raise_on_arbitrary_markup(fragments):
    parse_html("".join(fragments))


@pytest.mark.parametrize(
    ("body", "header"),
    [
        ("café".encode(), "Content-Type: text/html; charset=unheard-of"),
        ("café".encode("latin-1"), 'Content-Type: text/html;\r\n charset="ISO-8859-1"'),
        ("café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        ("<meta charset=latin1>café".encode("latin-1"), "Server: none"),
        (b"2;note\r\nca\r\n3\r\nf\xc3\xa9\r\n0\r\n\r\n", "transfer-encoding: chunked"),
        (gzip.compress("café".encode(), mtime=0), "Content-Encoding: gzip"),
        (zlib.compress("café".encode(), wbits=-15), "Content-Encoding: deflate"),
    ],
)
def test_decodes_response_body_across_charsets_and_encodings(body, header):
    text = records.decode_response_body(
        parse_message(make_http_response(body, header), "HTTP")
    )
    assert parse_html(text).text == "café"


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(records, "MAX_INFLATED_BYTES", 1000)
    response = parse_message(
        make_http_response(gzip.compress(bytes(10**6)), "Content-Encoding: gzip"),
        "HTTP",
    )
    with pytest.raises(records.MalformedRecordError):
        records.decode_response_body(response)


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_warc_response(
        7, HTML.encode(), "Content-Type: text/html", "Link: <a>", "Link: <b>"
    )
    rows = derive_records(archive(spark, [source])).collect()
    metadata, conversion = (parse_record(row.record) for row in rows)

    for row, derived in zip(rows, (metadata, conversion), strict=True):
        assert derived.get("WARC-Refers-To") == row.refers_to == "<urn:test:7>"
        assert derived.get("WARC-Target-URI") == "http://a.example/7"
        assert (
            derived.get("WARC-Block-Digest")
            == row.block_digest
            == compute_digest(derived.body)
        )
        assert (row.source_digest, row.source_intact) == (
            compute_digest(HTML.encode()),
            True,
        )
    assert metadata.get("WARC-Concurrent-To") == rows[1].record_id != rows[0].record_id
    assert conversion.body.decode() == parse_html(HTML).text
    summary = json.loads(metadata.body)
    assert list(map(tuple, summary["warc_headers"])) == parse_record(source).fields
    assert summary["http_headers"][1:] == [["Link", "<a>"], ["Link", "<b>"]]
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_edge_case_records_produce_expected_rows(spark):
    intact_outputs = [("metadata", True), ("conversion", True)]
    cases = [
        (None, [(None, None)]),
        (b"\xff junk", [(None, None)]),
        (make_warc_response(2, b"cut short")[:-9], [(None, None)]),
        (make_warc_response(3, b"", kind="request"), []),
        (
            make_warc_response(4, b"\x89PNG", "Content-Type: image/png"),
            intact_outputs[:1],
        ),
        (
            make_warc_response(5, b"altered", digest=compute_digest(b"")),
            [(warc_type, False) for warc_type, _ in intact_outputs],
        ),
        (
            make_warc_response(6, b"\xff\xff", "Content-Encoding: gzip"),
            [(None, True), intact_outputs[0]],
        ),
        *[(make_warc_response(7, b""), intact_outputs)] * 2,
        (make_warc_response(9, generate_text(1, 300_000).encode()), intact_outputs),
    ]
    source_df = with_colliding_columns(archive(spark, [source for source, _ in cases]))
    rows = derive_records(
        source_df.selectExpr("*", "1 AS error"), carry=("number",)
    ).collect()
    assert [(row.number, row.warc_type, row.source_intact) for row in rows] == [
        (index, *row)
        for index, (_, expected_rows) in enumerate(cases)
        for row in expected_rows
    ]
    assert all((row.error is None) == (row.record is not None) for row in rows)
    assert parse_record(rows[-1].record).body.decode() == generate_text(1, 300_000)
    assert derive_records(archive(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_archive_files(spark, tmp_path, compression):
    nested_warc = b"one\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\ntwo"
    sources = [
        make_warc_response(0, nested_warc, "Content-Type: text/plain"),
        make_warc_response(1, HTML.encode()),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    crawl_df = read_archives(spark, str(tmp_path / "crawl.warc.gz"))
    assert [row.record for row in crawl_df.collect()] == sources

    derived_df = derive_records(crawl_df)
    write_archives(derived_df, str(tmp_path / "derived"), compression)
    reloaded_df = read_archives(spark, str(tmp_path / "derived"))
    assert to_multiset(reloaded_df.select("record")) == to_multiset(
        derived_df.select("record")
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    sources = [
        make_warc_response(0, b"short"),
        make_warc_response(1, b"long" * 2**22),
        make_warc_response(2, b""),
    ]
    records_df = archive(spark, [*sources, None]).selectExpr(
        "'response' AS warc_type", "record"
    )
    write_archives(records_df.coalesce(1), str(tmp_path / "written"))
    [file] = (tmp_path / "written").glob("*/part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(sources)


def test_recovers_complete_records_from_truncated_file(spark, tmp_path):
    first = make_warc_response(0, b"whole")
    second = make_warc_response(1, generate_text(1, 99).encode())
    (tmp_path / "plain.warc").write_bytes(first + second[:-50])
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-50]
    )
    records_df = read_archives(spark, str(tmp_path)).select("number", "record")
    assert to_multiset(records_df) == to_multiset([(0, first), (1, None)] * 2)
