"""Tests for phrase counts and collocations against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import phrase_counts, routes, shards
from riskloom.llm.collocations import split_score, mine_collocations
from riskloom.llm.phrase_counts import Tallies, find_frequent_phrases
from tests.llm.support import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def random_repetitive_text(seed, n_words):
    """Generate text from a small vocabulary so that many phrases repeat. Includes fixed phrases and all separators."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "x\0y",
        "😀",
        "￿",
        "new york",
        "once upon the time of old",
    ]
    separators = [" "] * 25 + [*"\t.,;:!?\n\x0b\x0c\r", "  ", "\xa0"]
    return "".join(rng.choice(words) + rng.choice(separators) for _ in range(n_words))


def corpus():
    rows = [
        (
            doc_id,
            random_repetitive_text(doc_id, 150),
            ("en", "en", "de", None, "und")[doc_id % 5],
        )
        for doc_id in range(40)
    ]
    return (
        rows
        + rows[:2]
        + [(*rows[2][:2], "fr")]
        + [(None, text, "ja") for text in EDGE_CASE_TEXTS]
    )


def reference_phrase_counts(rows, max_words=5):
    counts = Counter()
    for _, text, lang in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", clause))
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_words + 1)
            )
            counts.update(
                (lang or "und", words[start:stop])
                for start, stop in spans
                if stop <= len(words)
            )
    return counts


def reference_collocations(rows, min_count, absorb_percent, top_k):
    counts, ranked = reference_phrase_counts(rows), []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        longer = (
            other
            for other_lang, other in candidates
            if other_lang == lang and len(other) > len(words)
        )
        superphrases = (
            other
            for other in longer
            if any(other[i : i + len(words)] == words for i in range(4))
        )
        if not any(
            100 * counts[lang, other] >= absorb_percent * count
            for other in superphrases
        ):
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            scores = [
                1000 * count * counts[lang, ()] // (left * right)
                for left, right in split_counts
            ]
            ranked.append(
                (
                    lang,
                    -min(scores),
                    -count,
                    b" ".join(words),
                    *split_counts[scores.index(min(scores))],
                    counts[lang, ()],
                )
            )
    ranks, collocations = Counter(), []
    for lang, score, count, phrase, left, right, n_words in sorted(ranked):
        ranks[lang] += 1
        collocations.append(
            (lang, ranks[lang], phrase.decode(), -count, left, right, n_words, -score)
        )
    return [row for row in collocations if row[1] <= top_k]


@pytest.mark.parametrize("min_count, percent, top", [(3, 100, 2000), (6, 60, 7)])
def test_collocations_match_brute_force_on_edge_case_and_duplicate_rows(
    spark, min_count, percent, top
):
    docs = table(spark, corpus(), SCHEMA).selectExpr(
        "*", "1 AS phrase", "'x' AS a", "2 AS shard", "3 AS rest"
    )
    actual = mine_collocations(
        docs, min_count=min_count, absorb_percent=percent, top=top
    )
    assert sorted(map(tuple, actual.collect())) == reference_collocations(
        corpus(), min_count, percent, top
    )


@pytest.mark.parametrize(
    "fan_out_bits, spare_bits",
    [(2, 1), (14, -21)],
    ids=["three shuffles", "collisions"],
)
def test_counts_are_unaffected_by_shuffle_stages_or_hash_collisions(
    spark, monkeypatch, fan_out_bits, spare_bits
):
    monkeypatch.setattr(shards, "SHARD_BYTES", 1000)
    monkeypatch.setattr(routes, "FAN_OUT_BITS", fan_out_bits)
    monkeypatch.setattr(phrase_counts, "SPARE_BITS", spare_bits)
    actual = find_frequent_phrases(table(spark, corpus(), SCHEMA), 9, 3).collect()
    counts = reference_phrase_counts(corpus(), 3).items()
    assert sorted(actual) == sorted(
        (lang, b" ".join(words).decode(), n)
        for (lang, words), n in counts
        if n >= 9 or not words
    )


def test_counts_all_overlapping_phrases_in_very_long_text(spark):
    actual = mine_collocations(
        table(spark, [(1, "la " * 1_500_000, "xx")], SCHEMA), max_words=3
    )
    n = 1_500_000
    assert sorted(map(tuple, actual.collect())) == [
        ("xx", 1, "la la", n - 1, n, n, n, 999),
        ("xx", 2, "la la la", n - 2, n, n - 1, n, 999),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " . ", "en")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_rows(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA), min_count=1).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**13 - 1, 10**14 + 7, 10**13, 10**14 + 7),
        (3 * 10**12 + 1, 9 * 10**15, 7 * 10**12, 3 * 10**12 + 2),
    ]
    scored = table(spark, cases, "a BIGINT, n BIGINT, l BIGINT, r BIGINT").selectExpr(
        "*", split_score(*"anlr")
    )
    assert all(
        score == 1000 * a * n // (left * right)
        for a, n, left, right, score in scored.collect()
    )


def test_fingerprint_present_in_every_shard_is_combined_into_one_count():
    sent = Tallies(
        np.array([5] * 1000 + [2**50]),
        np.ones(1001, int),
        np.arange(1001),
        np.arange(1001) * 2**33,
    )
    received = Tallies.of(pa.table(routes.ShuffleRoute(2000, 40).packets(sent, 0)))
    assert all(map(np.array_equal, received, sent))
    assert received.unsettled(100).counts.tolist() == [100, 1]
    assert received.frequent_by_shard(100).shards.tolist() == list(range(1000))


def test_shuffle_fan_out_is_bounded_regardless_of_shard_count(monkeypatch):
    monkeypatch.setattr(routes, "FAN_OUT_BITS", 6)
    route = routes.ShuffleRoute(25_000_000, 20)
    keys = np.sort(np.random.default_rng(0).integers(2**route.key_bits, size=10_000))
    assert (
        1
        < len(route.packets(Tallies(keys, *np.ones((3, len(keys)), int)), 0)["cargo"])
        <= 64
    )
