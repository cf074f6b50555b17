"""Stratified train/test splits and cross-validation folds with exact class proportions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.frames import with_columns
from riskloom.functions.draws import random_bits
from riskloom.functions.sql import literal
from riskloom.operators.quantiles import Distributions
from riskloom.vocabulary import SEED

TEST_FRACTION = Fraction(1, 5)
N_FOLDS = 5

IS_TRAIN = "data_split = 'train'"
IS_TEST = "data_split = 'test'"


def stratified_split(
    df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    key_cols: Sequence[str],
    test_share: Fraction | float = TEST_FRACTION,
    folds: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split`` and, for train rows, a 0-based ``fold_no``.

    Each class holds out ``test_share`` of its rows, rounded to the nearest row, and its folds differ
    in size by at most one. Each row gets a seeded hash of its unique key (``key_cols``) and is assigned
    by comparing it with the hashes at the fold boundaries, so no rows are shuffled or sorted.
    """
    if not 0 <= test_share <= 1 or folds < 1:
        raise ValueError(
            "test_share must lie from 0 to 1, and there must be at least one fold"
        )
    hash_expr = random_bits(key_cols, seed, "split")
    distributions = Distributions.by_group(df, label_col, classes, hash_expr)

    last_ranks = {}
    for label in classes:
        n_train = distributions.size(label) - round(
            distributions.size(label) * test_share
        )
        fold_ends = {
            fold_no: n_train * (fold_no + 1) // folds for fold_no in range(folds)
        }
        last_ranks[label] = {
            fold_no: end - 1 for fold_no, end in fold_ends.items() if end
        }
    thresholds = distributions.at_ranks(
        {label: ranks.values() for label, ranks in last_ranks.items()}
    )

    branches = [
        f"WHEN {label_col} = {literal(label)} AND _ticket <= {thresholds[label, rank]}L THEN {fold_no}"
        for label, ranks in last_ranks.items()
        for fold_no, rank in ranks.items()
    ]
    fold_no = f"CASE {' '.join(branches)} END" if branches else "int(NULL)"
    with_folds = with_columns(with_columns(df, _ticket=hash_expr), fold_no=fold_no)
    return with_folds.selectExpr(
        "* EXCEPT (_ticket)", "IF(fold_no IS NULL, 'test', 'train') AS data_split"
    )
