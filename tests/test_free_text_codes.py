"""Tests that free-text answers are encoded without a shuffle unless the lookup table is too large to broadcast."""

import hashlib

import pytest

from riskloom.frames import create_local_df
from riskloom.operators import encoding
from riskloom.operators.encoding import MISSING_CATEGORY, UNSEEN_CODE, CategoryCodes
from tests.support import plan_of


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_free_text_is_materialized_and_shuffled_only_above_broadcast_limit(
    spark, monkeypatch, is_broadcast
):
    # Synthetic answers: long strings that differ only at the end, and one equal to another's SHA-256 digest.
    long_text = "é" * 5000
    known_answers = [
        long_text,
        long_text + "a",
        hashlib.sha256(long_text.encode()).hexdigest(),
        "x" * 63,
        "x" * 64,
        "",
        None,
    ]
    df = create_local_df(
        spark,
        enumerate([*known_answers, long_text + "b", "y"]),
        "id INT, reason STRING",
    )
    codes = CategoryCodes.learn(df.where(f"id < {len(known_answers)}"), ["reason"])
    materialized_dfs = []
    original_materialize = encoding.materialize
    monkeypatch.setattr(
        encoding,
        "materialize",
        lambda input_df: materialized_dfs.append(input_df)
        or original_materialize(input_df),
    )
    if not is_broadcast:
        monkeypatch.setattr(encoding, "BROADCAST_ROWS", len(known_answers) - 1)

    encoded_df = codes.apply(df)
    categories = [MISSING_CATEGORY if text is None else text for text in known_answers]
    assert sorted(encoded_df.collect()) == list(
        enumerate(
            [*map(sorted(categories).index, categories), UNSEEN_CODE, UNSEEN_CODE]
        )
    )
    assert (
        not materialized_dfs and ") Exchange" not in plan_of(encoded_df)
    ) == is_broadcast
