"""The algorithms that run inside tasks, against brute force on random input."""

import os
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import merge_spans, counts_to_offsets, concat_ranges
from riskloom.llm.capture_index import loser_tree_merge
from riskloom.llm.divide_skip import InvertedIndex, MergeSkip
from riskloom.llm.fm_index import FmIndex, build_suffix_array
from riskloom.llm.licenses import longest_increasing_subsequence, patience_align
from riskloom.llm.minimisers import SymbolSequence, split, split_super_k_mers
from riskloom.llm.substring_dedup import count_windows
from riskloom.llm.suffix_dedup import longest_previous_factors, sort_suffixes
from riskloom.llm.texts import NON_WHITE_SPACE_TABLE, WordIndex
from riskloom.llm.top_k import VerticalBlock
from riskloom.llm.toxicity import fit_extreme_value_distribution, find_maximal_segments

deterministic_settings = settings(derandomize=True, deadline=None, database=None)


@deterministic_settings
@given(st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=5))
def test_words_hash_alike_exactly_if_they_are_equal(texts):
    words = WordIndex(
        pa.array(texts, pa.string()), NON_WHITE_SPACE_TABLE, fold_case=False
    )
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert (strings := words.strings().to_pylist()) == sum(expected, [])
    assert (
        len(set(strings))
        == len(set(words.hashes()))
        == len(set(zip(strings, words.hashes())))
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_cover_the_same_and_never_touch(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    firsts, stops = merge_spans(starts, starts + lengths)
    assert concat_ranges(firsts, stops - firsts).tolist() == sorted(
        set(concat_ranges(starts, lengths))
    )
    assert all(firsts[1:] > stops[:-1])


def test_pieces_hold_each_window_once_and_equal_windows_share_a_key():
    codes = np.random.default_rng(0).integers(1, 4, 150_000).astype(np.uint64)
    window = 12
    symbols = SymbolSequence(
        codes, codes, np.array([0, 5, 70_000]), np.array([5, 70_000, 150_000]), None
    )
    for stride in (12, 5, 1):
        pieces, keys = split(
            symbols, split_super_k_mers(symbols, window, 1), window, stride
        )
        starts = concat_ranges(pieces.firsts, pieces.counts).tolist()
        assert sorted(starts) == [*range(5, 70_000 - 11), *range(70_000, 150_000 - 11)]
        keyed = {
            (codes[at : at + window].tobytes(), key)
            for at, key in zip(starts, np.repeat(keys, pieces.counts))
        }
        assert len(keyed) == len(dict(keyed)) < len(starts)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 200]), min_size=5, max_size=5),
        min_size=1,
        max_size=40,
    )
)
def test_longest_previous_factors_and_window_counts(rows):
    lengths, sources = longest_previous_factors(
        *sort_suffixes(np.array(rows, np.uint8))
    )
    for at, row in enumerate(rows):
        matches = [len(os.path.commonprefix([row, earlier])) for earlier in rows[:at]]
        assert lengths[at] == max(matches, default=0)
        assert not lengths[at] or matches[sources[at]] == lengths[at]
    assert sorted(count_windows(np.array(rows, np.int32))[1]) == sorted(
        Counter(map(tuple, rows)).values()
    )


@deterministic_settings
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.integers(1, 4), min_size=1, max_size=4),
)
def test_the_fm_index_locates_every_occurrence(text, phrase):
    ended = [*text, 0]
    assert build_suffix_array(np.array(ended)).tolist() == sorted(
        range(len(ended)), key=lambda at: ended[at:]
    )
    index = FmIndex(np.array(text, np.int32), 5)
    length = np.array([len(phrase)])
    found = index.locate(concat_ranges(*index.search(np.array(phrase), length, length)))
    assert sorted(found) == [
        at for at in range(len(text)) if text[at : at + len(phrase)] == phrase
    ]


@deterministic_settings
@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_merge_skip_finds_the_members_on_enough_lists(lists, needed):
    members = [member for own in lists for member in sorted(own)]
    bounds = list(pairwise(counts_to_offsets(list(map(len, lists))).tolist()))
    expected = [
        (member, n)
        for member, n in sorted(Counter(members).items())
        if n >= needed and not 3 <= member < 9
    ]
    assert list(MergeSkip(members, bounds, needed, range(3, 9))) == expected


@deterministic_settings
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=2, max_size=30),
    st.integers(1, 4),
)
def test_divide_skip_finds_the_first_similar_member_of_each_group(sets, group_size):
    query, *members = (np.array(sorted(own), np.uint64) for own in sets)
    index = InvertedIndex(members, np.arange(len(members)) // group_size)
    expected = {}
    for at, own in enumerate(sets[1:]):
        if 2 * len(own & sets[0]) >= len(own | sets[0]):
            expected.setdefault(at // group_size, (at, len(own & sets[0])))
    assert list(
        index.similar(query, Fraction(1, 2), (len(query) + 1) // 2, range(0))
    ) == list(expected.values())


@deterministic_settings
@given(st.lists(st.integers(-4, 4).filter(bool), max_size=25))
def test_maximal_segments_are_the_best_segments_taken_in_turn(scores):
    def best_first(start: int, stop: int) -> list[tuple]:
        spans = [
            (sum(scores[a:b]), a - b, -a, b)
            for a, b in combinations(range(start, stop + 1), 2)
        ]
        total, _, first, end = max(spans, default=(0, 0, 0, 0))
        return (
            [
                *best_first(start, -first),
                (-first, end - 1, total),
                *best_first(end, stop),
            ]
            if total > 0
            else []
        )

    totals = counts_to_offsets(scores)
    hits = [at for at, score in enumerate(scores) if score > 0]
    found = find_maximal_segments(
        [totals[at] for at in hits], [totals[at + 1] for at in hits]
    )
    assert [
        (hits[first], hits[last], score) for first, last, score in found
    ] == best_first(0, len(scores))


def test_the_extreme_value_law_is_recovered():
    draw = np.random.default_rng(1)
    lengths = draw.integers(20, 3000, 20_000)
    law = fit_extreme_value_distribution(
        draw.gumbel(np.log(0.004 * lengths) / 0.5, 1 / 0.5), lengths
    )
    assert abs(law.decay - 0.5) < 0.03 and abs(law.rate / 0.004 - 1) < 0.15


@deterministic_settings
@given(
    st.lists(st.integers(0, 6), max_size=20), st.lists(st.integers(0, 6), max_size=20)
)
def test_an_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[a] == right[b] for a, b in pairs) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(pairs)
    )
    assert bool(pairs) == bool(set(left) & set(right)) and len(
        patience_align(left, left)
    ) == len(left)


def test_unique_words_frame_the_alignment_and_gaps_are_filled():
    assert longest_increasing_subsequence(list(enumerate([8, 3, 4, 9, 5, 1, 6]))) == [
        (1, 3),
        (2, 4),
        (4, 5),
        (6, 6),
    ]
    left = "the cat on the mat moved".split()
    right = "moved the the cat by the mat".split()
    assert patience_align(left, right) == [(0, 2), (1, 3), (3, 5), (4, 6)]


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=9))
def test_the_loser_tree_merges_stably(runs):
    keys = sum(map(sorted, runs), [])
    bounds = list(pairwise(counts_to_offsets(list(map(len, runs))).tolist()))
    assert list(loser_tree_merge(keys, bounds)) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_bounds_rule_out_most_candidates_and_none_of_the_best():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-100, 100, (20, 64)).repeat(50, axis=0) + draw.integers(
        -9, 9, (1000, 64)
    )
    block = VerticalBlock(np.arange(1000), vectors)
    scores = (vectors @ vectors[0]).tolist()
    assert len(block.survivors(vectors[0], 5, 0)[0]) < 60
    assert (
        block.search(vectors[0], 5, 0)
        == sorted(list(enumerate(scores))[1:], key=lambda hit: -hit[1])[:5]
    )
