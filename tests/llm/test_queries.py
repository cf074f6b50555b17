"""Tests for the corpus jobs on the sample tables, checked against SQL, brute force or held-out labels."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.tables import TABLE_COLUMNS
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, kept_bytes
from tests.support import assert_same_rows, read_input, run_sql, write_tables

SMALL, MEDIUM = (
    os.path.join(os.environ["TEST_DATA_DIR"], sample)
    for sample in ("sf0.001", "sf0.01")
)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.hard_negatives, queries_sql.HARD_NEGATIVES),
        (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, tmp_path, job, statement):
    tables = {name: read_input(SMALL, name) for name in TABLE_COLUMNS}
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10**9)
    ]
    tables["documents"] = pa.Table.from_pylist(
        tables["documents"].to_pylist() + edge_case_rows
    )
    assert_same_rows(
        job(spark, write_tables(tmp_path, **tables)),
        run_sql(SMALL, statement, **tables),
    )


def test_repeated_bytes_match_brute_force(spark):
    docs = read_input(SMALL, "documents").to_pydict()
    actual = collect_by_id(queries.repeated_bytes(spark, SMALL))
    expected = [
        hashlib.sha256(data).hexdigest()
        for data in kept_bytes(docs["text"], 200, keep_first=False)
    ]
    assert [actual[doc_id]["kept_sha256"] for doc_id in docs["doc_id"]] == expected


@pytest.mark.parametrize(
    "job, column",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, job, column):
    labels = read_input(MEDIUM, "labels")
    actual = collect_by_id(job(spark, MEDIUM))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    held_out = [row for row in labels.to_pylist() if actual[row["doc_id"]]["held_out"]]
    assert sum(
        actual[row["doc_id"]]["predicted"] == row[column] for row in held_out
    ) >= 0.95 * len(held_out)
    train_labels = labels.filter(
        [not actual[doc_id]["held_out"] for doc_id in labels["doc_id"].to_pylist()]
    )
    assert (
        collect_by_id(
            job(
                spark,
                write_tables(
                    tmp_path,
                    documents=read_input(MEDIUM, "documents"),
                    labels=train_labels,
                ),
            )
        )
        == actual
    )


def test_source_mix_is_within_one_document_of_each_target(spark):
    rows = queries.source_mix(spark, MEDIUM).collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        abs(n_words - target) < max(row.size for row in rows)
        for (_, target), n_words in sampled_words.items()
    )


def test_detects_license_notices_without_false_positives(spark):
    license_markers = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache",
        "CC-BY-NC-4.0": "by-nc",
        "GPL-3.0": "general public",
        "MIT": "mit license",
    }
    actual = collect_by_id(queries.license_notices(spark, MEDIUM))
    for doc in read_input(MEDIUM, "documents").to_pylist():
        assert actual[doc["doc_id"]]["licenses"] == [
            name
            for name, marker in license_markers.items()
            if marker in doc["text"].lower()
        ]


def test_every_page_is_archived_and_indexed(spark, tmp_path):
    pages = read_input(SMALL, "pages").to_pylist()
    actual = queries.archived_pages(spark, SMALL, str(tmp_path)).collect()
    expected_sizes = {page["page_id"]: len(page["html"].encode()) for page in pages}
    assert {row.page_id: row.payload_bytes for row in actual} == expected_sizes
    assert (
        list(tmp_path.glob("archives/*.warc.gz"))
        and (tmp_path / "capture_index/_SUCCESS").exists()
    )
