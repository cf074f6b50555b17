"""Tests for the toxicity and quality classifiers on held-out texts."""

import math
import random
import re
from collections import Counter

import pytest
import zstandard

from riskloom.llm.learning import sample_labelled_documents
from riskloom.llm.quality import chunks_of, fit_quality
from riskloom.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    extract_spans,
    table,
)

# The insults and garbled texts are synthetic test data.
INSULTS = ("grumbleworm", "snarkpit", "blorthead", "fizzwit")


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = random_text(seed, 150).split()
    for position in rng.sample(range(150), 5):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def garbled(seed: int) -> str:
    words = random_text(seed, 150).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def labelled(spark, generators_by_label, minority_label):
    labels = [
        (n, minority_label if n % 4 == 0 else 1 - minority_label) for n in range(400)
    ]
    docs = table(spark, [(n, generators_by_label[label](n)) for n, label in labels])
    return docs, table(spark, labels, "doc_id BIGINT, label INT")


def plain(seed: int) -> str:
    return random_text(seed, 40 + seed % 300)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(*labelled(spark, (plain, insulting), 1))


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(*labelled(spark, (garbled, plain), 0))


def test_classifies_unseen_texts(spark, toxicity, quality):
    for model, generators in (
        (toxicity, (plain, insulting)),
        (quality, (garbled, plain)),
    ):
        scored = model.score(
            table(spark, [(n, generators[n % 2](n)) for n in range(1000, 1200)])
        )
        assert scored.where("predicted = doc_id % 2").count() >= 196


def test_finds_all_toxic_passages_in_long_text_without_length_bias(spark, toxicity):
    filler = random_text(7, 40_000)
    texts = [
        f"{filler} Snarkpit, ka fizzwit {filler} blortheads and grumbleworm",
        filler * 2,
    ]
    actual = collect_by_id(toxicity.score(table(spark, enumerate(texts))))
    assert extract_spans(texts[0], actual[0]["passages"]) == [
        "Snarkpit, ka fizzwit",
        "blortheads and grumbleworm",
    ]
    assert (actual[0]["predicted"], actual[1]["predicted"], actual[1]["passages"]) == (
        1,
        0,
        [],
    )


def test_quality_score_uses_entire_text(spark, quality):
    texts = [
        random_text(1, 50_000),
        random_text(1, 1000) + "### ".join(random_text(2, 50_000).split()),
    ]
    actual = collect_by_id(quality.score(table(spark, enumerate(texts))))
    assert (actual[0]["predicted"], actual[1]["predicted"]) == (1, 0)
    assert b"".join(chunks_of(texts[0].encode())) == texts[0].encode()


def calibrated_probability(calibration, features):
    terms = zip(features, calibration.lows, calibration.highs, calibration.weights)
    logit = calibration.intercept + sum(
        min(max(value, low), high) * weight for value, low, high, weight in terms
    )
    return 1 / (1 + math.exp(-logit))


def test_lexicon_contains_all_significant_tokens_and_passages_match_brute_force(spark):
    def tokenise(text):
        return [
            (word, word[:6] + b"-")
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        ]

    # Each toxic text is a different permutation of the same 110,000 synthetic insults.
    toxic_words = [f"{number:06x}q" for number in range(110_000)]
    texts = [
        " ".join(random.Random(n).sample(toxic_words, len(toxic_words)))
        for n in range(12)
    ]
    texts += [
        " ".join(
            f"z{number:05x}" for number in random.Random(n).sample(range(2**18), 99_000)
        )
        for n in range(14)
    ]
    docs = table(spark, enumerate(texts))
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 12) AS label"))

    toxic_counts, clean_counts = Counter(), Counter()
    for n, text in enumerate(texts):
        (toxic_counts if n < 12 else clean_counts).update(
            {token for pair in tokenise(text) for token in pair}
        )
    toxic_prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    log_odds = math.log((12 + toxic_prior) / toxic_prior)
    assert (
        2 * 12 * math.log(1 / toxic_prior) > 16
        and len(model.lexicon.tokens) == len(toxic_counts) == 220_000
    )
    assert (
        model.lexicon.log_odds.min(),
        model.lexicon.log_odds.max(),
    ) == pytest.approx((log_odds, log_odds))

    test_texts = [
        " ".join(
            random.Random(n).sample(
                [*toxic_words[:6], *(f"ok{i}" for i in range(20))], 15
            )
        )
        for n in range(20)
    ]
    for row in model.score(table(spark, enumerate(test_texts))).collect():
        scores = [
            log_odds if word in toxic_counts else model.lexicon.background
            for word, _ in tokenise(row.text)
        ]
        passage_scores, pending = [], [(0, 15)]
        while pending:
            low, high = pending.pop()
            spans = (
                (sum(scores[a:b]), a, b)
                for a in range(low, high)
                for b in range(a + 1, high + 1)
            )
            if (best := max(spans, default=(0,)))[0] > 0:
                passage_scores, pending = [*passage_scores, best[0]], [
                    *pending,
                    (low, best[1]),
                    (best[2], high),
                ]
        neg_log_e_values = [
            model.law.decay * score - math.log(model.law.rate * 16)
            for score in (0, *passage_scores)
        ]
        significant = [value for value in neg_log_e_values[1:] if value >= math.log(20)]
        features = (
            min(max(neg_log_e_values), 20),
            math.log1p(sum(significant)),
            math.log(16),
        )
        assert len(row.passages) == len(significant)
        assert row.score == pytest.approx(
            calibrated_probability(model.calibration, features)
        )


def test_quality_scores_match_per_chunk_compression_reference(spark, quality):
    def compressed_size(text, dictionary):
        options = {"write_content_size": False, "write_dict_id": False}
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), **options
        )
        return sum(
            len(compressor.compress(text[i : i + 256]))
            for i in range(0, len(text), 256)
        )

    texts = [
        re.sub("[ñÑ]", "n", generate(n))[:512]
        for n in range(1100, 1110)
        for generate in (plain, garbled)
    ]
    for row in quality.score(table(spark, enumerate(texts))).collect():
        bad_size, good_size = (
            sum(compressed_size(row.text.encode(), d) for d in class_dicts) / 2
            for class_dicts in zip(*quality.dictionaries)
        )
        features = ((bad_size - good_size) / 528, good_size / 528, 528**-0.5)
        assert row.size_difference == pytest.approx(features[0])
        assert row.score == pytest.approx(
            calibrated_probability(quality.calibration, features)
        )


def test_trains_dictionaries_from_very_short_and_very_long_texts(spark):
    docs = table(
        spark,
        [
            *((n, garbled(n)[:90]) for n in range(6)),
            *((n, random_text(n, 60_000)) for n in range(6, 12)),
        ],
    )
    model = fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id >= 6) AS label"))
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for pair in model.dictionaries
        for dictionary in pair
    )


def test_scores_edge_case_rows(spark, toxicity, quality):
    docs = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "'x' AS score", "'y' AS predicted"
    )
    for model in (toxicity, quality):
        rows = model.score(docs).collect()
        scores = {row.text: row.score for row in rows}
        assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
        assert all(
            0 <= row.score == scores[row.text] <= 1 and row.predicted in (0, 1)
            for row in rows
        )
        assert (
            model.score(docs, threshold=scores[""]).where("text = ''").first().predicted
            == 1
        )
        assert model.score(table(spark, [])).count() == 0


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_fit_handles_empty_or_single_class_labels(spark, fit):
    docs = table(spark, enumerate([*EDGE_CASE_TEXTS, *map(plain, range(20))]))
    labels = docs.selectExpr("doc_id", "0 AS label")
    assert {row.score for row in fit(docs, labels.limit(0)).score(docs).collect()} == {
        0.5
    }
    assert max(row.score for row in fit(docs, labels).score(docs).collect()) < 0.3


def test_sample_is_bounded_and_excludes_duplicates_and_invalid_labels(spark):
    docs = table(
        spark,
        [
            *((n, plain(min(n, 5))) for n in range(1, 9)),
            (1, plain(1)),
            (None, plain(0)),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 0),
        (7, 0),
        (99, 1),
        (None, 1),
    ]
    sample = sample_labelled_documents(
        docs, table(spark, labels, "doc_id BIGINT, label INT"), 100, 0
    )
    assert sorted((row.label, row.text) for row in sample.collect()) == [
        (0, plain(5)),
        (1, plain(1)),
    ]
    assert (
        45
        <= sample_labelled_documents(*labelled(spark, (plain, plain), 0), 50, 0).count()
        <= 50
    )
