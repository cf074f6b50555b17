"""Synthetic corpus generators and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import create_local_df

# Texts that every operator must handle: null, empty, whitespace-only, one word, irregular whitespace and non-ASCII.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "  Zwei\x0bWörter hier \n",
    "日本語 の テキスト 😀",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ra", "tu", "ze", "ñe", "bo", "shi", "van"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new, unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return create_local_df(spark, rows, schema).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def extract_spans(text: str, spans: Iterable[dict]) -> list[str]:
    """Return the substring covered by each byte span."""
    return [text.encode()[span["start"] : span["stop"]].decode() for span in spans]


def kept_bytes(
    texts: Sequence[str | None], window_size: int, keep_first: bool
) -> list[bytes]:
    """Return each text's bytes with duplicate substrings removed. ``texts`` must be in corpus order."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    seen, deduplicated = set(), []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            window = data[i : i + window_size]
            if window in seen or (counts[window] > 1 and not keep_first):
                removal_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window)
        deduplicated.append(
            bytes(
                value for value, is_removed in zip(data, removal_mask) if not is_removed
            )
        )
    return deduplicated


def reference_deduplicated_words(
    rows: Sequence[tuple], window_size: int
) -> list[list[bytes]]:
    """Return the words of each (doc_id, text) row, dropping windows that also occur in a document with a smaller id."""
    tokenised = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, words in sorted(tokenised):
        for i in range(len(words) - window_size + 1):
            min_rank.setdefault(tuple(words[i : i + window_size]), rank)
    deduplicated = []
    for rank, words in tokenised:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if min_rank[tuple(words[i : i + window_size])] < rank
        ]
        removed_positions = {
            position for i in starts for position in range(i, i + window_size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def shingles(text: str | None, size: int) -> frozenset:
    """Return the set of word shingles in the text."""
    words = (text or "").encode().lower().split()
    return frozenset(
        b" ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def similar(sets: dict[int, frozenset], threshold: str) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every id pair at or above the threshold."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a in sets for b in sets if a < b and sets[a]
    )
    pair_sizes = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if denominator * overlap >= numerator * union
    }


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_contamination(
    text: str | None, items: Sequence[tuple], ngram_size: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the contaminated word count and the ids of the matching benchmark items."""

    def tokenise(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenise(item)
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))
