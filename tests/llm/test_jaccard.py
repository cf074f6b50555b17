"""Tests for the Jaccard similarity join and connected components against brute-force references."""

import random
from fractions import Fraction

import pytest

from riskloom.llm import jaccard, routes, shards
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard import (
    SETS_PER_BLOCK,
    find_near_duplicate_components,
    find_similar_pairs,
)
from riskloom.llm.shingle_profiles import build_shingle_profiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    random_text,
    shingles,
    similar,
    reference_components,
    table,
)
from tests.support import assert_same_rows


def corpus() -> dict[int, str | None]:
    """Build a corpus of exact duplicates, chained overlapping texts and near-duplicate groups larger than a block.

    One of the large groups includes its unedited original and the other does not.
    """
    chain_words = random_text(1, 400).split()
    long_text = random_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "zwei wÖrter hier",
        *(random_text(100 + n, 5 + n) for n in range(30)),
        *[random_text(3, 60)] * 5,
        *(" ".join(chain_words[6 * n : 6 * n + 100]) for n in range(40)),
        *(
            replace_random_words(random_text(4, 120), n, n % 4)
            for n in range(2 * SETS_PER_BLOCK)
        ),
        *(
            replace_random_words(random_text(5, 110), n, 1 + n % 2)
            for n in range(SETS_PER_BLOCK + 50)
        ),
        long_text,
        replace_random_words(long_text, 1, 300),
        replace_random_words(long_text, 2, 900),
    ]
    return dict(zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize("size, threshold", [(4, "0.85"), (5, "0.8")])
def test_components_match_brute_force(spark, size, threshold):
    texts = corpus()
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    roots = reference_components(sets, similar(sets, threshold))
    actual = collect_by_id(
        find_near_duplicate_components(
            table(spark, texts.items()), size, float(threshold)
        )
    )
    assert actual == {
        n: {"doc_id": n, "n_shingles": len(sets[n]), "component_id": roots[n]}
        for n in sets
    }


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark):
    texts, min_id_by_set = corpus(), {}
    canonical_ids = {
        doc_id: min_id_by_set.setdefault(shingles(texts[doc_id], 4), doc_id)
        for doc_id in sorted(texts)
    }
    pairs, duplicates = find_similar_pairs(table(spark, texts.items()), 4, 0.85)
    expected = similar(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, "0.85"
    )
    assert {(a, b): similarity for a, b, similarity in pairs.collect()} == expected
    assert dict(duplicates.collect()) == {
        n: canonical_id
        for n, canonical_id in canonical_ids.items()
        if n != canonical_id and shingles(texts[n], 4)
    }


def make_templated_pages(n_pages: int) -> dict[int, str]:
    """Generate pages from a 200-word template with 20 slots of four values each.

    Every tenth page is a near-duplicate of the previous one.
    """
    rng = random.Random(0)
    words = [f"w{position}" for position in range(200)]
    pages = []
    for n in range(n_pages):
        for position in rng.sample(range(5, 200, 10), 20 if n % 10 < 9 else 4):
            words[position] = f"w{position}-{rng.randrange(4)}"
        pages.append(" ".join(words))
    return dict(enumerate(pages))


def test_templated_pages_are_shuffled_only_to_candidate_blocks(spark, monkeypatch):
    def spy_visits(*args, original_visits=jaccard._SimilaritySelfJoin.visits):
        probe_counts.append((probes := original_visits(*args)).count())
        return probes

    probe_counts = []
    monkeypatch.setattr(jaccard._SimilaritySelfJoin, "visits", spy_visits)
    for texts in (make_templated_pages(600), make_templated_pages(1200)):
        pairs, _ = find_similar_pairs(table(spark, texts.items()), 4, 0.85)
    min_id_by_set = {
        shingles(text, 4): doc_id for doc_id, text in reversed(texts.items())
    }
    expected = similar(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, "0.85"
    )
    assert {(a, b): similarity for a, b, similarity in pairs.collect()} == expected
    assert len(expected) <= probe_counts[1] <= min(2.5 * probe_counts[0], 300)


def test_three_stage_shuffle_produces_same_profiles(spark, monkeypatch):
    def collect_profiles():
        return build_shingle_profiles(
            table(spark, list(corpus().items())[:150]), 4, Fraction(4, 5)
        ).toArrow()

    monkeypatch.setattr(shards, "SHARD_BYTES", 2000)
    expected = collect_profiles()
    monkeypatch.setattr(routes, "FAN_OUT_BITS", 2)
    assert_same_rows(collect_profiles(), expected)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    words = [f"w{n}" for n in range(20)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:17])
    below_threshold = " ".join(words[4:])
    rows = [
        (5, full_text),
        (5, full_text),
        (6, at_threshold),
        (7, below_threshold),
        (None, full_text),
        (8, "other"),
        (9, "other"),
        (9, full_text),
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS row", "2 AS component_id", "3 AS shard"
    )
    actual = (
        find_near_duplicate_components(docs, 1, 0.85)
        .orderBy("doc_id", "n_shingles")
        .collect()
    )
    expected_non_null = [
        (5, 20, 5),
        (5, 20, 5),
        (6, 17, 5),
        (7, 16, 7),
        (8, 1, 5),
        (9, 1, 5),
        (9, 20, 5),
    ]
    assert list(map(tuple, actual)) == [(None, 20, None), *expected_non_null]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert find_near_duplicate_components(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_near_duplicate_components(table(spark, []), threshold=0)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000), 300)
    edges = [*zip(path, path[1:]), *((n, 2500) for n in range(2000, 3000))]
    edges += [
        (rng.randrange(4000, 4600), rng.randrange(4000, 4600)) for _ in range(350)
    ]
    actual = connected_components(
        table(spark, [*edges, (None, 1)], "node BIGINT, neighbour BIGINT"), 5000
    ).collect()
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
