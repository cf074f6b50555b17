"""Reads WARC archives and writes web pages as WARC 1.1 (ISO 28500), deduplicating payloads with revisit records.

Each record is written as a separate gzip member, so it can be fetched using only an index entry's offset and length.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import OutputConflictError
from riskloom.frames import with_columns
from riskloom.functions.sql import literal
from riskloom.llm.file_pieces import BufferedFileView, compute_file_splits
from riskloom.operators.groups import salted_lookup_join, with_group_totals
from riskloom.operators.quality import require_columns
from riskloom.runtime import materialize_as_table
from riskloom.sources import storage
from riskloom.sources.staging import staged_files

ARCHIVE_BYTES = 32 * 2**20
BATCH_BYTES = 8 * 2**20
GZIP_LEVEL = 3
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Archives up to MAX_WHOLE_FILE_BYTES are read into memory. Larger ones are streamed, with one task per SPLIT_BYTES.
MAX_WHOLE_FILE_BYTES = 2 * ARCHIVE_BYTES
SPLIT_BYTES = 2**31

CAPTURES_SCHEMA = (
    "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING, "
    "fetched_at TIMESTAMP, page_id BIGINT, payload_bytes BIGINT, payload_digest STRING, refers_to BIGINT"
)

Content = bytes | BufferedFileView

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)")


def write_archives(
    pages_df: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one record per (page_id, url, html) row to a new directory and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    is written as a response and the rest as revisits. Rows tied on that id, including duplicates, are all
    responses; null ids sort lowest. Null html becomes an empty payload and a null url becomes ``about:blank``.
    The optional ``fetched_at`` column sets the record date, which defaults to the Unix epoch. Other columns
    are ignored. Payloads are never truncated, and empty input produces a directory with no archives.

    Task retries are idempotent: file names come from the partition id and records are written in a fixed order.
    Files are staged and committed together once all are complete. A non-empty output directory is rejected.
    """
    require_columns(pages_df, ["page_id", "url", "html"], "the pages")
    spark = pages_df.sparkSession
    if storage.list_names(spark, path):
        raise OutputConflictError(
            f"{path} is not empty: archives need a folder of their own"
        )
    fetched_at_expr = (
        "try_cast(fetched_at AS TIMESTAMP)"
        if "fetched_at" in pages_df.columns
        else "NULL"
    )
    normalized_df = pages_df.selectExpr(
        f"struct(bigint(page_id) AS id, coalesce(url, '{UNKNOWN_URL}') AS url, "
        f"coalesce({fetched_at_expr}, timestamp_seconds(0)) AS fetched_at) AS page",
        "binary(coalesce(html, '')) AS payload",
    )
    # A sort-merge join shuffles duplicate rows to the same partition, where the writer gives them unique record ids.
    hashed_df = with_columns(normalized_df, digest="unhex(sha2(payload, 256))").hint(
        "merge"
    )
    grouped_df = with_group_totals(hashed_df, "digest", "page", stored=("max", "page"))
    is_revisit = f"length(payload) >= {min_revisit_bytes} AND NOT page.id <=> stored.id"
    records_df = grouped_df.selectExpr(
        "page", "digest", "payload", f"IF({is_revisit}, stored, NULL) AS original"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(record, GZIP_LEVEL, wbits=31)
            for record in _serialize_with_unique_ids(batches)
        )
        for file_index, archive in enumerate(
            _batch_by_size(((member, len(member)) for member in members), archive_bytes)
        ):
            staging_dir.write(
                f"part-{TaskContext.get().partitionId():05}-{file_index:04}.warc.gz",
                b"".join(archive),
            )
            yield pa.record_batch({"n_records": [len(archive)]})

    with staged_files(spark, path, "part-*") as staging_dir:
        counts_df = _format_records(
            records_df.sortWithinPartitions("digest", "page")
        ).mapInArrow(write_partition, "n_records BIGINT")
        n_records = counts_df.selectExpr("coalesce(sum(n_records), 0)").first()[0]
    storage.write_note(spark, f"{path}/_SUCCESS", "")
    return n_records


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    strict: bool = True,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the response and revisit records of ``.warc`` and ``.warc.gz`` files at ``path`` as ``CAPTURES_SCHEMA`` rows.

    If ``payloads`` is true, responses also include their ``payload``. ``payload_bytes`` and ``payload_digest``
    (an unprefixed base32 SHA-1) describe the full payload, even for revisits. ``page_id`` and ``refers_to`` are
    null for archives written by other tools.

    The result does not depend on how a file is split, and only a single record or gzip member has to fit in task
    memory. Files larger than ``piece_bytes`` are read twice, first to find the split boundaries (see
    ``riskloom.llm.file_pieces``). On file systems that only Spark can access, files are read whole and must be
    under 2 GB.

    In ``strict`` mode, a truncated or corrupt record fails the job. Otherwise reading resumes at the next valid
    record, and the skipped byte range is reported as a row of type ``damaged`` containing only its location.
    """
    if piece_bytes < 1:
        raise ValueError("a piece needs at least one byte")
    spark_schema = StructType.fromDDL(
        f"{CAPTURES_SCHEMA}, payload BINARY" if payloads else CAPTURES_SCHEMA
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_range(
        archive: str, content: Content, start: int, stop: int
    ) -> Iterator[pa.RecordBatch]:
        for captures in _batch_by_size(
            _iter_captures(archive, content, start, stop, strict), BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content_scalar in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                content = content_scalar.as_py()
                yield from read_range(archive, content, 0, len(content))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with storage.open_in_task(split["uri"]) as file:
                yield from read_range(
                    split["path"], BufferedFileView(file), split["start"], split["stop"]
                )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    is_large = f"length > {min(piece_bytes, MAX_WHOLE_FILE_BYTES)}"
    large_files_df = files_df.where(is_large).selectExpr(
        "path", "_metadata.file_path AS uri", "length"
    )
    sample_uri = large_files_df.selectExpr("min(uri)").first()[0]
    if sample_uri is None or not storage.is_arrow_accessible(sample_uri):
        return files_df.select("path", "content").mapInArrow(read_files, spark_schema)
    streamed_df = compute_file_splits(
        large_files_df, piece_bytes, _iter_record_offsets
    ).mapInArrow(read_splits, spark_schema)
    return (
        files_df.where(f"NOT {is_large}")
        .select("path", "content")
        .mapInArrow(read_files, spark_schema)
        .union(streamed_df)
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return (page_id, url, fetched_at, payload) for each capture at ``path``, resolving the payloads of revisits.

    Revisits are joined to responses on the payload digest; the payload is null if no archive at ``path`` has a match.
    The join is salted to spread revisits of the same payload across tasks. The result is empty if there are no archives.
    """
    page_columns = ("page_id", "url", "fetched_at", "payload")
    responses_df = read_archives(spark, path).where("record_type = 'response'")
    revisits_df = materialize_as_table(
        read_archives(spark, path, payloads=False).where("record_type = 'revisit'")
    )
    referenced_df = responses_df.join(
        revisits_df.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    payloads_df = referenced_df.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    return responses_df.select(*page_columns).union(
        salted_lookup_join(
            revisits_df, payloads_df, "payload_digest", "archive, offset"
        ).select(*page_columns)
    )


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], size_limit: int
) -> Iterator[list]:
    """Group items into batches, yielding each one once its total size reaches ``size_limit``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (batch_size := batch_size + size) >= size_limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _format_records(records_df: DataFrame) -> DataFrame:
    """Return each page's ``record_id`` and, as ``rest``, the record bytes after that field. Null fields are omitted."""
    crlf = "chr(13) || chr(10)"
    blank_line = f"X'{_BLANK_LINE.hex()}'"
    http_headers = "'HTTP/1.1 200 OK', 'Content-Type: text/html; charset=utf-8', 'Content-Length: ' || length(payload)"
    parts_df = with_columns(
        records_df,
        sha1="sha1(payload)",
        head=f"binary(concat_ws({crlf}, {http_headers})) || {blank_line}",
        body="IF(original IS NULL, payload, X'')",
    )
    revisit_fields = {
        "WARC-Profile": literal(REVISIT_PROFILE),
        "WARC-Refers-To": f"'<urn:uuid:' || {_record_id_expr('original')} || '>'",
        "WARC-Refers-To-Target-URI": _target_uri_expr("original"),
        "WARC-Refers-To-Date": _warc_date_expr("original"),
        "Refers-To-Page-ID": "original.id",
    }
    fields = {
        "WARC-Type": "IF(original IS NULL, 'response', 'revisit')",
        "WARC-Date": _warc_date_expr("page"),
        "WARC-Target-URI": _target_uri_expr("page"),
        "WARC-Payload-Digest": f"'sha1:' || {_base32_expr('sha1')}",
        "Page-ID": "page.id",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": "length(head) + length(body)",
        **{
            name: f"IF(original IS NULL, NULL, {value})"
            for name, value in revisit_fields.items()
        },
    }
    header_lines = ", ".join(
        f"'{name}: ' || string({value})" for name, value in fields.items()
    )
    rest_expr = f"concat(binary(concat_ws({crlf}, {header_lines})), {blank_line}, head, body, {blank_line})"
    return parts_df.selectExpr(
        f"{_record_id_expr('page')} AS record_id", f"{rest_expr} AS rest"
    )


def _serialize_with_unique_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield serialized records. Duplicate rows must be adjacent; all but the first get an id derived from the first's."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["record_id"].to_pylist(), batch["rest"])
    )
    for base_id, duplicates in groupby(rows, itemgetter(0)):
        for duplicate_index, (_, rest) in enumerate(duplicates):
            record_id = (
                uuid.uuid5(uuid.UUID(base_id), str(duplicate_index))
                if duplicate_index
                else base_id
            )
            yield f"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:{record_id}>\r\n".encode() + rest.as_py()


def _record_id_expr(page_col: str) -> str:
    """Return a SQL expression for a version 8 UUID derived from a hash of the page and its payload."""
    hash_input = f"concat_ws(' ', hex(digest), unix_micros({page_col}.fetched_at), coalesce(string({page_col}.id), ''), {page_col}.url)"
    return f"regexp_replace(md5({hash_input}), '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})', '$1-$2-8$3-8$4-')"


def _warc_date_expr(page_col: str) -> str:
    utc_timestamp = f"timestampadd(MICROSECOND, unix_micros({page_col}.fetched_at), TIMESTAMP_NTZ'1970-01-01')"
    return f"replace(string({utc_timestamp}), ' ', 'T') || 'Z'"


def _target_uri_expr(page_col: str) -> str:
    """Return a SQL expression that percent-encodes spaces and control characters, which would break the header."""
    url = f"{page_col}.url"
    unsafe_pattern = literal(r"[\x00-\x20\x7f]")
    encoded = f"array_join(transform(split({url}, ''), c -> IF(c RLIKE {unsafe_pattern}, '%' || hex(c), c)), '')"
    return f"IF({url} RLIKE {unsafe_pattern}, {encoded}, {url})"


def _base32_expr(sha1_col: str) -> str:
    """Return a SQL expression converting a hex SHA-1 to RFC 4648 base32, at ten hex digits per eight characters."""
    groups = ", ".join(
        f"lpad(conv(substr({sha1_col}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_captures(
    archive: str, content: Content, start: int, stop: int, strict: bool
) -> Iterator[tuple[dict, int]]:
    """Yield each capture in one split of the archive, along with its approximate size in memory."""
    last_valid_end = start

    def build_damaged_rows(gap_end: int) -> list[tuple[dict, int]]:
        row = {
            "archive": archive,
            "offset": last_valid_end,
            "length": gap_end - last_valid_end,
            "record_type": "damaged",
        }
        return [(row, len(archive))] if last_valid_end < gap_end else []

    for offset, end, captures in _iter_valid_records(
        archive, content, start, stop, strict
    ):
        yield from build_damaged_rows(offset)
        for capture, size in captures:
            yield {
                "archive": archive,
                "offset": offset,
                "length": end - offset,
                **capture,
            }, size
        last_valid_end = end
    yield from build_damaged_rows(stop)


def _iter_record_offsets(archive: str, content: Content, start: int) -> Iterator[int]:
    return (
        offset
        for offset, _, _ in _iter_valid_records(
            archive, content, start, len(content), strict=False
        )
    )


def _iter_valid_records(
    archive: str, content: Content, offset: int, stop: int, strict: bool
) -> Iterator[tuple[int, int, list[tuple[dict, int]]]]:
    """Yield (offset, end, captures) for each valid record or gzip member that starts before ``stop``."""
    parse, magic = (
        (_parse_gzip_member, _GZIP_MAGIC)
        if archive.endswith(".gz")
        else (_parse_record, _WARC_MAGIC)
    )
    while 0 <= offset < stop:
        try:
            captures, end = parse(content, offset)
        except (ValueError, KeyError, zlib.error) as error:
            if strict:
                raise ValueError(f"{archive} is damaged: {error!r}") from error
            offset = content.find(magic, offset + 1)
            continue
        yield offset, end, captures
        offset = end


def _parse_gzip_member(
    content: Content, offset: int
) -> tuple[list[tuple[dict, int]], int]:
    """Parse the gzip member at ``offset`` and return its captures and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    position = offset
    while not decompressor.eof:
        if not (chunk := content[position : position + 2**13]):
            raise ValueError(f"the member at {offset} is cut off")
        parts.append(decompressor.decompress(chunk))
        position += len(chunk)
    member, captures, start = b"".join(parts), [], 0
    while start < len(member):
        record_captures, start = _parse_record(member, start)
        captures += record_captures
    return captures, position - len(decompressor.unused_data)


def _parse_record(data: Content, start: int) -> tuple[list[tuple[dict, int]], int]:
    """Parse the record at ``start`` and return its capture (if it is a response or revisit) and end offset."""
    if (
        not _matches_at(data, _WARC_MAGIC, start)
        or (header_stop := data.find(_BLANK_LINE, start)) < 0
    ):
        raise ValueError("a record lacks its version or its header")
    header = data[start:header_stop].decode(errors="replace")
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_start = header_stop + len(_BLANK_LINE)
    block_stop = block_start + int(fields["content-length"])
    if block_stop < block_start or not _matches_at(data, _BLANK_LINE, block_stop):
        raise ValueError("a record lacks its end")
    # The WARC 1.0 grammar wraps the URI in angle brackets, and some writers follow it.
    if version == "WARC/1.0" and (
        bracketed := re.fullmatch("<(.*)>", fields.get("warc-target-uri", ""))
    ):
        fields["warc-target-uri"] = bracketed[1]
    stop = block_stop + len(_BLANK_LINE)
    is_capture = fields["warc-type"] in ("response", "revisit")
    return (
        [(_build_capture(fields, data[block_start:block_stop]), stop - start)]
        if is_capture
        else []
    ), stop


def _matches_at(data: Content, expected: bytes, offset: int) -> bool:
    return data[offset : offset + len(expected)] == expected


def _build_capture(fields: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = (
        block.partition(_BLANK_LINE)
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    if fields["warc-type"] == "response":
        size, digest = len(payload), _sha1_base32(payload)
    else:
        length_match = _CONTENT_LENGTH.search(http_headers)
        payload = None
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fetched_at": datetime.fromisoformat(fields["warc-date"]),
        "page_id": page_id,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": payload,
    }
