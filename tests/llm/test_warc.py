"""Round-trip tests for WARC archives and the capture index."""

import base64
import gzip
import hashlib
import random
import uuid
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import col

from riskloom.errors import OutputConflictError
from riskloom.llm.capture_index import build_capture_histories, url_key
from riskloom.llm.file_pieces import BufferedFileView
from riskloom.llm.warc import read_archives, read_pages, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table

SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic pages and records. One page body mimics a WARC record boundary.
BODIES = [
    *EDGE_CASE_TEXTS * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    random_text(1, 100_000),
    *["<p>again</p>"] * 40,
]
PAGES = [
    (page_id, f"https://example.org/{page_id % 7}", html)
    for page_id, html in enumerate(BODIES)
]
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
    b"WARC-Target-URI: http://example.org/\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path, min_bytes
):
    pages = table(spark, PAGES, SCHEMA)
    num_written = write_archives(
        pages, str(tmp_path), min_revisit_bytes=min_bytes, archive_bytes=3000
    )
    actual = {row.page_id: row for row in read_archives(spark, str(tmp_path)).collect()}
    assert (
        num_written == len(actual) == len(PAGES)
        and len({row.archive for row in actual.values()}) > 3
    )
    max_id_by_html = {html or "": page_id for page_id, _, html in PAGES}
    for page_id, url, html in PAGES:
        row, payload = actual[page_id], (html or "").encode()
        is_revisit = len(payload) >= min_bytes and max_id_by_html[html or ""] != page_id
        expected = (
            ("revisit", max_id_by_html[html or ""], None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (row.url, row.record_type, row.refers_to, row.payload) == (
            url,
            *expected,
        )
        assert row.payload_bytes == len(payload)
        assert base64.b32decode(row.payload_digest) == hashlib.sha1(payload).digest()
        gzip_member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        record = gzip.decompress(gzip_member).decode()
        assert (
            record.startswith("WARC/1.1\r\n")
            and f"WARC-Record-ID: {row.record_id}" in record
        )
        assert (
            not is_revisit
            or f"WARC-Refers-To: {actual[row.refers_to].record_id}" in record
        )


def test_read_pages_resolves_revisit_payloads(spark, tmp_path):
    pages = [
        *PAGES,
        PAGES[0],
        PAGES[-1],
        (None, "https://example.org/", "<p>again</p>"),
    ]
    write_archives(table(spark, pages, SCHEMA), str(tmp_path), archive_bytes=3000)
    actual = Counter(
        (row.page_id, row.url, bytes(row.payload))
        for row in read_pages(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (page_id, url, (html or "").encode()) for page_id, url, html in pages
    )


def test_keeps_orphan_revisit_and_strips_legacy_uri_brackets(spark, tmp_path):
    orphan = THIRD_PARTY_WARC.replace(b"response", b"revisit").replace(
        b"http://example.org/", b"<http://example.org/>"
    )
    (tmp_path / "old.warc").write_bytes(orphan)
    [row] = read_pages(spark, str(tmp_path)).collect()
    assert (row.url, row.payload) == ("http://example.org/", None)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        (None, None, "x"),
        (4, "http://a/ b\r\nc: é", "x"),
        (4, "http://a/ b\r\nc: é", "x"),
        (None, "", "y"),
    ]
    write_archives(
        table(spark, rows, SCHEMA).selectExpr("*", "1 AS digest", "2 AS page"),
        str(tmp_path),
    )
    captures = read_archives(spark, str(tmp_path)).selectExpr(
        "*", "'p' AS position", "'t' AS tail"
    )
    actual = build_capture_histories(captures).orderBy("position").collect()
    duplicate_response = (4, "http://a/%20b%0D%0Ac:%20é", "response", None)
    expected = [
        (None, "", "response", None),
        duplicate_response,
        duplicate_response,
        (None, "about:blank", "revisit", 4),
    ]
    assert [
        (row.page_id, row.url, row.record_type, row.refers_to) for row in actual
    ] == expected
    assert len({row.record_id for row in actual}) == 4 and {
        row.tail for row in actual
    } == {"t"}


def test_headers_contain_valid_uuids_exact_timestamps_and_revisit_digests(
    spark, tmp_path
):
    pages = spark.range(400).selectExpr(
        "id AS page_id",
        "'http://a/😀 ' || chr(id % 32) AS url",
        "string(id DIV 2) AS html",
        "timestamp_micros((id - 200) * 1234567890120) AS fetched_at",
    )
    write_archives(pages, str(tmp_path))
    actual = (
        read_archives(spark, str(tmp_path))
        .selectExpr("*", "unix_micros(fetched_at) AS micros")
        .collect()
    )
    assert len({row.record_id for row in actual}) == 400
    for row in actual:
        assert uuid.UUID(row.record_id.strip("<>")).version == 8
        assert (row.url, row.micros) == (
            f"http://a/😀%20%{row.page_id % 32:02X}",
            (row.page_id - 200) * 1234567890120,
        )
        assert (
            base64.b32decode(row.payload_digest)
            == hashlib.sha1(str(row.page_id // 2).encode()).digest()
        )


def test_empty_input_writes_no_archives_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert write_archives(table(spark, [], SCHEMA), str(tmp_path)) == 0
    assert build_capture_histories(read_archives(spark, str(tmp_path))).count() == 0
    assert read_pages(spark, str(tmp_path)).count() == 0
    with pytest.raises(OutputConflictError):
        write_archives(table(spark, PAGES, SCHEMA), str(tmp_path))


def test_reads_third_party_archives_and_names_truncated_file_in_error(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    [row] = read_archives(spark, str(tmp_path)).collect()
    assert (row.page_id, row.payload, row.offset + row.length) == (
        None,
        b"body",
        len(THIRD_PARTY_WARC),
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_non_strict_read_reports_corruption_and_resumes_at_next_record(
    spark, tmp_path, name, pack
):
    record = pack(THIRD_PARTY_WARC[THIRD_PARTY_WARC.rindex(b"WARC/1.0") :])
    # The second and last records are deliberately truncated.
    (tmp_path / name).write_bytes(record + record[:-15] + record + record[:30])
    captures = read_archives(spark, str(tmp_path), strict=False)
    actual = captures.orderBy("offset").select("record_type", "length").collect()
    assert actual == [
        ("response", len(record)),
        ("damaged", len(record) - 15),
        ("response", len(record)),
        ("damaged", 30),
    ]


def make_warc_record(payload):
    header = THIRD_PARTY_WARC[
        THIRD_PARTY_WARC.rindex(b"WARC/1.0") : THIRD_PARTY_WARC.rindex(
            b"Content-Length"
        )
    ]
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(payload), payload)


def test_file_splits_read_each_record_once_despite_corruption_and_nested_archive(
    spark, tmp_path
):
    expected = []
    for name, pack in (
        ("a b%.warc", bytes),
        ("a.warc.gz", lambda record: gzip.compress(record, 0)),
    ):
        nested_archive = b"".join(
            pack(make_warc_record(b"inner %d" % n)) for n in range(25)
        )
        payloads = [
            None,
            *(b"page %d" % n for n in range(9)),
            nested_archive,
            b"",
            None,
            b"x" * 2500,
            b"last",
            None,
        ]
        # A None payload marks a deliberately corrupt byte range.
        parts = [
            b"?" * 1100 if payload is None else pack(make_warc_record(payload))
            for payload in payloads
        ]
        (tmp_path / name).write_bytes(b"".join(parts))
        expected += zip(
            [name] * len(parts),
            accumulate(map(len, parts), initial=0),
            map(len, parts),
            payloads,
        )
    (tmp_path / "small.warc").write_bytes(make_warc_record(b"small"))
    expected.append(("small.warc", 0, len(make_warc_record(b"small")), b"small"))

    captures = read_archives(spark, str(tmp_path), strict=False, piece_bytes=2000)
    actual = captures.selectExpr(
        "substring_index(archive, '/', -1)", "offset", "length", "payload"
    ).collect()
    assert sorted(actual) == expected and captures.rdd.getNumPartitions() > 10
    with pytest.raises(PythonException, match="is damaged"):
        read_archives(spark, str(tmp_path), piece_bytes=8000).collect()


def test_buffered_file_view_slice_and_find_match_bytes():
    rng = random.Random(0)
    data = rng.randbytes(20_000)
    view = BufferedFileView(pa.BufferReader(data), window_bytes=64)
    for start in rng.choices(range(20_100), k=300):
        stop = start + rng.randrange(300)
        pattern = data[rng.randrange(19_990) :][:5]
        assert (view[start:stop], view.find(pattern, start)) == (
            data[start:stop],
            data.find(pattern, start),
        )
    assert [
        view.find(data[offset : offset + 5], 0) for offset in range(4090, 4100)
    ] == list(range(4090, 4100))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    pages = spark.range(50).selectExpr(
        "id AS page_id", "'u' AS url", "IF(id < 49, 'x', raise_error('gone')) AS html"
    )
    with pytest.raises(PySparkException):
        write_archives(pages, f"{tmp_path}/archives")
    assert list(tmp_path.iterdir()) == []


def test_histories_are_globally_ordered_when_skewed_url_spans_range_partitions(
    spark, tmp_path
):
    pages = spark.range(600).selectExpr(
        "id AS page_id",
        "IF(id % 2 = 0, 'http://www.hot.example/', concat('https://host', id % 31, '.example/a')) AS url",
        "string(id % 3 DIV 2) AS html",
        "timestamp_seconds(1700000000 + id * 37 % 101) AS fetched_at",
    )
    write_archives(pages, str(tmp_path), archive_bytes=20_000)
    rows = (
        build_capture_histories(
            read_archives(spark, str(tmp_path)), captures_per_range=50
        )
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(1, 601))
    assert rows == sorted(
        rows, key=lambda row: (row.url_key, row.fetched_at, row.archive, row.offset)
    )
    assert all(
        row.fetched_at.timestamp() == 1700000000 + row.page_id * 37 % 101
        for row in rows
    )
    for _, history in groupby(rows, lambda row: row.url_key):
        previous_digest = None
        for capture_no, row in enumerate(history, 1):
            assert (row.capture_no, row.changed) == (
                capture_no,
                row.payload_digest != previous_digest,
            )
            previous_digest = row.payload_digest


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org/a?x=1&y=2": "org,example)/a?x=1&y=2",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org./#x?y": "org,example)/",
        None: "",
    }
    urls = table(spark, [(url,) for url in expected], "url STRING")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected
