"""Tests that compare token counts with the reference tokenizer libraries."""

import base64
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.errors import MissingInputError
from riskloom.llm import queries
from riskloom.llm.arrays import counts_to_offsets
from riskloom.llm.pre_tokens import PreTokenSplitter
from riskloom.llm.token_counts import (
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    count_tokens,
    make_token_counter,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_text, table
from tests.support import plan_of, read_input

FILE = Path(os.environ[TOKENIZER_DIR_ENV_VAR], queries.DEFAULT_TOKENIZER_FILE)
SENTENCEPIECE_MODEL = FILE.with_name("piece_bpe_32k.model")
SMALL_DATA_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
OTHER_TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    SENTENCEPIECE_MODEL.name,
]
EDGE_CASE_FRAGMENTS = [
    *" '\n\t\x1c\x85\xa0 ​́\0stremvldSé7²!-日😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return make_token_counter(vocabulary)


@pytest.fixture(scope="module")
def library():
    return make_reference_counter(FILE)


def make_reference_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text or ""))
    if path.suffix == ".tiktoken":
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        encoding = Encoding(
            path.stem,
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda text: len(encoding.encode_ordinary(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(count)
    ]


def test_pre_tokens_match_reference():
    texts = make_edge_case_texts(5000)
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    data = "".join(texts).encode()
    boundaries = PreTokenSplitter().borders(
        data, counts_to_offsets([len(text.encode()) for text in texts])
    )
    expected = [
        text[start:stop]
        for text in texts
        for _, (start, stop) in pre_tokenizer.pre_tokenize_str(text)
    ]
    assert [
        data[start:stop].decode() for start, stop in pairwise(boundaries)
    ] == expected


def test_counts_match_reference_for_edge_case_texts(counter, library):
    texts = make_edge_case_texts(5000)
    assert list(counter(pa.array(texts))["n_tokens"]) == list(map(library, texts))


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(), max_size=6))
def test_counts_match_reference_for_arbitrary_texts(counter, library, texts):
    assert list(counter(pa.array(texts, pa.string()))["n_tokens"]) == list(
        map(library, texts)
    )


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    config = json.loads(FILE.read_text()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {
            token: token_id
            for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
        },
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(config))
    tiny_vocabulary = Vocabulary.load("tiny.json", str(tmp_path))
    assert sorted(tiny_vocabulary.whole) == [b"a", b"ab", b"b", b"bc", b"c"]
    actual = make_token_counter(tiny_vocabulary)(pa.array(["abc", "ab"]))
    assert (list(actual["n_tokens"]), list(actual["n_whole"])) == ([2, 1], [0, 1])


@pytest.mark.parametrize("name", OTHER_TOKENIZER_FILES)
def test_counts_match_reference_for_each_tokenizer_format(name):
    token_counter = make_token_counter(Vocabulary.load(name))
    reference_counter = make_reference_counter(FILE.with_name(name))
    unicode_texts = [
        f"a{chr(code_point)}1 {chr(code_point)}"
        for code_point in range(0, 0x32000, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(3000),
        *unicode_texts,
        "▁a ▁▁ <s> <unk>",
        random_text(1, 20_000),
        "x" * 9000,
    ]
    assert list(token_counter(pa.array(texts))["n_tokens"]) == list(
        map(reference_counter, texts)
    )
    assert list(token_counter(pa.array(["the price of gold"]))["n_whole"]) == [4]
    assert list(token_counter(pa.array([None], pa.string()))["n_tokens"]) == [0]


def test_job_accepts_custom_tokenizer(spark):
    counts_df = queries.token_counts(
        spark, SMALL_DATA_DIR, tokenizer=SENTENCEPIECE_MODEL.name
    )
    reference_counter = make_reference_counter(SENTENCEPIECE_MODEL)
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_input(SMALL_DATA_DIR, "documents").to_pylist()
    }
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        doc_id: reference_counter(text) for doc_id, text in texts.items()
    }


def test_rejects_bpe_dropout_cross_word_tokens_and_missing_files(tmp_path):
    config = json.loads(FILE.read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="chance"):
        Vocabulary.load("random.json", str(tmp_path))
    (tmp_path / "phrases.model").write_bytes(
        SENTENCEPIECE_MODEL.read_bytes().replace("▁into".encode(), "in▁to".encode())
    )
    with pytest.raises(ValueError, match="across words"):
        Vocabulary.load("phrases.model", str(tmp_path))
    with pytest.raises(MissingInputError):
        Vocabulary.load("absent.json")


def test_handles_edge_cases_long_texts_duplicate_rows_and_column_name_collisions(
    spark, vocabulary, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 400_000),
        "x" * 100_000,
        "one two",
        "one two",
        "one two three",
    ]
    docs = table(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' AS N_Tokens", "1 AS over_limit"
    )
    counts_df = count_tokens(docs, vocabulary, limit=2)
    assert counts_df.columns == [
        "doc_id",
        "text",
        "over_limit",
        "n_bytes",
        "n_tokens",
        "n_whole",
    ]
    rows = counts_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library(row.text)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len((row.text or "").encode()),
            expected,
            expected > 2,
        )
    assert count_tokens(docs.limit(0), vocabulary).collect() == []


def test_invalid_utf8_counts_as_replacement_characters(counter, library):
    # Synthetic text containing an invalid UTF-8 byte.
    actual = counter(pa.array([b"caf\xe9 au lait"]))
    assert (actual["n_bytes"], list(actual["n_tokens"])) == (
        [12],
        [library("caf� au lait")],
    )


def test_job_counts_all_documents_and_skips_shuffle_with_enough_input_files(
    spark, library, tmp_path
):
    spark.read.parquet(f"{SMALL_DATA_DIR}/documents.parquet").repartition(
        8
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert "Exchange" not in plan_of(queries.token_counts(spark, str(tmp_path)))
    counts_df = queries.token_counts(spark, SMALL_DATA_DIR)
    expected = {
        doc["doc_id"]: library(doc["text"])
        for doc in read_input(SMALL_DATA_DIR, "documents").to_pylist()
    }
    assert {
        doc_id: row["n_tokens"] for doc_id, row in collect_by_id(counts_df).items()
    } == expected
