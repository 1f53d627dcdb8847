"""Tests for converting ARC to WARC and reading it back, using synthetic archives, some deliberately corrupted."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tarebook.llm import archives
from tests.llm.corpora import collect_by_id, generate_text, add_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
SHARED_PAYLOAD = b"x" * 1000
FAKE_HEADER_PAYLOAD = b"\r\n\r\nWARC/1.1\r\n\nhttp://trap.test/ 1.2.3.4 19990101000000 text/html 3\n\xff\x00"


def arc(version, records):
    extra_fields = b" 200 - - 0 made.arc" if version == 2 else b""
    file_header = (
        b"filedesc://made.arc",
        b"19960923142103",
        b"%d 0 Tests\nURL IP-address\n" % version,
    )
    return [
        b"%s 192.0.2.1 %s text/html; charset=x%s %d\n%s\n"
        % (url, date, extra_fields, len(block), block)
        for url, date, block in [file_header, *records]
    ]


@pytest.fixture
def source(tmp_path):
    folder = tmp_path / "arc"
    (folder / "deeper").mkdir(parents=True)
    v1_records = [
        (
            b"http://a.test/with space",
            b"19961104142103",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        ),
        (b"http://a.test/late", b"20050101000000", HTTP_HEADER + SHARED_PAYLOAD),
        (b"http://a.test/small", b"200501010101", HTTP_HEADER + SHARED_PAYLOAD[1:]),
        (b"dns:a.test", b"20050101000000", b"a.test. IN A 192.0.2.1"),
        (b"ftp://a.test/file", b"20050101000000", SHARED_PAYLOAD),
    ]
    v2_records = [
        (b"http://b.test/early", b"19990101000000", HTTP_HEADER + SHARED_PAYLOAD),
        (b"http://b.test/small", b"19990101000000", HTTP_HEADER + SHARED_PAYLOAD[1:]),
        (b"http://b.test/empty", b"19990101000000", b"HTTP/1.0 204 No Content\n\n"),
        (
            b"http://b.test/long",
            b"19990101000000",
            HTTP_HEADER + generate_text(1, 200).encode() * 5000,
        ),
        *(
            (
                b"http://b.test/copy%d" % n,
                b"20000101000000",
                HTTP_HEADER + SHARED_PAYLOAD,
            )
            for n in range(300)
        ),
    ]
    (folder / "one.arc").write_bytes(b"".join(arc(1, v1_records)))
    (folder / "deeper" / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, arc(2, v2_records)))
    )
    return folder


def test_conversion_preserves_arc_v1_and_v2_records(spark, source, tmp_path):
    results = archives.convert_arcs(
        archives.list_archives(spark, str(source)), str(tmp_path / "warc")
    )
    assert sorted(results.select("n_records", "n_revisits", "error").collect()) == [
        (6, 1, None),
        (305, 300, None),
    ]
    records = archives.with_originals(archives.read_warcs(results), "url", "payload")
    assert records.select("record_id").distinct().count() == 311
    by_url = collect_by_id(records, "url")
    fake_header_record = by_url["http://a.test/with%20space"]
    assert (fake_header_record.record_type, fake_header_record.date) == (
        "response",
        "1996-11-04T14:21:03Z",
    )
    assert (fake_header_record.http_head, fake_header_record.payload) == (
        HTTP_HEADER.decode(),
        FAKE_HEADER_PAYLOAD,
    )
    revisit = by_url["http://a.test/late"]
    assert (revisit.record_type, revisit.payload, revisit.original) == (
        "revisit",
        None,
        ("http://b.test/early", SHARED_PAYLOAD),
    )
    assert revisit.payload_digest == hashlib.sha1(SHARED_PAYLOAD).hexdigest()
    small_record = by_url["http://a.test/small"]
    assert (small_record.record_type, small_record.date) == (
        "response",
        "2005-01-01T01:01:00Z",
    )
    non_http_types = [
        by_url[url].record_type for url in (None, "dns:a.test", "ftp://a.test/file")
    ]
    assert non_http_types == ["warcinfo", "response", "resource"]
    assert by_url["http://b.test/empty"].payload == b""
    assert by_url["http://b.test/long"].payload == generate_text(1, 200).encode() * 5000


def test_warc_output_is_standard_compliant_and_deterministic(spark, source, tmp_path):
    listing = archives.list_archives(spark, str(source))
    dirty_listing = add_conflicting_columns(
        listing.union(listing).union(listing.select(lit(None))), "number", "original"
    )
    outputs = []
    for name, files in (("a", listing), ("b", dirty_listing)):
        archives.convert_arcs(files, str(tmp_path / name), precedence=col("url"))
        outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2
    content = b"".join(map(gzip.decompress, outputs[0].values()))
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        content.count(
            b"WARC-Payload-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(SHARED_PAYLOAD).digest())
        )
        == 303
    )
    assert content.count(b"WARC-Refers-To-Target-URI: http://a.test/late\r\n") == 301


def test_reports_corruption_and_converts_preceding_records(spark, tmp_path):
    valid_arc = b"".join(
        arc(
            1,
            [
                (b"http://a.test/%d" % n, b"20050101000000", HTTP_HEADER + b"page")
                for n in range(2)
            ],
        )
    )
    files = {
        "cut.arc": valid_arc[:-9],
        "junk.arc": valid_arc + b"no header\n",
        "version.arc": valid_arc.replace(b"1 0 Tests", b"7 0 Tests"),
        "date.arc": valid_arc.replace(b"20050101", b"20051301"),
        "zip.arc.gz": gzip.compress(valid_arc)[:20],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    results = archives.convert_arcs(
        archives.list_archives(spark, str(tmp_path)), str(tmp_path / "warc")
    )
    record_counts = {
        Path(row.source).name: row.n_records
        for row in results.filter("error IS NOT NULL").collect()
    }
    assert record_counts == {
        "cut.arc": 2,
        "junk.arc": 3,
        "version.arc": 0,
        "date.arc": 1,
        "zip.arc.gz": 0,
    }
    assert archives.read_warcs(results).count() == 6


def test_payload_digest_mismatch_raises(spark, source, tmp_path):
    results = archives.convert_arcs(
        archives.list_archives(spark, str(source)), str(tmp_path / "warc")
    )
    for path in (tmp_path / "warc").iterdir():
        path.write_bytes(gzip.decompress(path.read_bytes()).replace(b"xxxx", b"xxxy"))
    with pytest.raises(PythonException, match="doesn't match its digest"):
        archives.read_warcs(results).collect()


def test_empty_input_directory(spark, tmp_path):
    results = archives.convert_arcs(
        archives.list_archives(spark, str(tmp_path)), str(tmp_path / "warc")
    )
    assert archives.read_warcs(results).collect() == []
