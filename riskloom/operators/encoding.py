"""Ordinal encoding: a category's code is its index among the feature's sorted values, or -1 if unseen."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.frames import aggregate, create_local_df, melt, with_columns
from riskloom.functions.sql import array_of, literal, quoted
from riskloom.operators.groups import salted_lookup_join
from riskloom.operators.ranking import with_row_number
from riskloom.runtime import BROADCAST_ROWS, materialize

UNSEEN_CODE = -1
MISSING_CATEGORY = "Missing"
CODES_SCHEMA = "feature STRING, category STRING, code INT"

# A feature's codes are inlined in the query plan only if its category count and lengths are within these limits.
MAX_INLINE_CATEGORIES = 256
MAX_INLINE_LENGTH = 4096

_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal codes for a set of categorical features.

    ``categories`` lists each feature's values in code order, so that encoding is a plain projection.
    A high-cardinality feature, such as free text, maps to None and is looked up in ``table`` instead.
    Lookups of up to ``BROADCAST_ROWS`` codes are broadcast. Larger ones use a salted join, which spreads
    a frequent value across many tasks. Nulls are replaced with ``null_as``, or treated as unseen if it is None.
    """

    categories: Mapping[str, Sequence[str] | None]
    null_as: str | None = None
    table: DataFrame | None = None

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], null_as: str = MISSING_CATEGORY
    ) -> "CategoryCodes":
        """Fit codes to the distinct values in ``df``, which should contain only training rows."""
        if not features:
            return cls({}, null_as)
        melted = melt(
            df, {name: f"coalesce({name}, {literal(null_as)})" for name in features}
        )
        distinct_values = materialize(melted.toDF("feature", "category").distinct())
        categories = _collect_small_category_lists(distinct_values, features)
        if None not in categories.values():
            return cls(categories, null_as)
        numbered = with_row_number(distinct_values, "feature", ["category"], "place")
        return cls(
            categories,
            null_as,
            materialize(
                numbered.selectExpr(*distinct_values.columns, "int(place - 1) AS code")
            ),
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, features: Sequence[str], null_as: str | None
    ) -> "CategoryCodes":
        """Restore codes from the output of ``to_table``."""
        return cls(_collect_small_category_lists(table, features), null_as, table)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return all codes as (feature, category, code) rows."""
        if self.table is not None:
            return self.table
        rows = [
            (name, value, code)
            for name, values in self.categories.items()
            for code, value in enumerate(values)
        ]
        return create_local_df(spark, rows, CODES_SCHEMA)

    def restricted_to(
        self, other: "CategoryCodes", spark: SparkSession
    ) -> dict[str, dict[str, int]]:
        """Map each feature's inlined categories in ``other`` to this instance's codes, preserving their order."""
        lookup_keys = other.to_table(spark).drop("code")
        known_codes = {
            (name, value): code
            for name, value, code in lookup_keys.join(
                self.to_table(spark), lookup_keys.columns
            ).collect()
        }
        return {
            name: {
                value: known_codes.get((name, value), UNSEEN_CODE) for value in values
            }
            for name, values in other.categories.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each categorical feature with its code, leaving all other columns unchanged."""
        select_exprs = {name: quoted(name) for name in df.columns}
        for name, values in self.categories.items():
            value_expr = f"coalesce({name}, {literal(self.null_as)})"
            if values is None:
                code_expr = f"_{name}_code"
                df = self._with_code(df, name, value_expr, code_expr)
            else:
                code_expr = (
                    f"int(array_position({array_of(values)}, {value_expr})) - 1"
                    if values
                    else "NULL"
                )
            select_exprs[name] = f"coalesce({code_expr}, {UNSEEN_CODE}) AS {name}"
        return df.selectExpr(*select_exprs.values()) if self.categories else df

    @cached_property
    def _n_codes(self) -> dict[str, int]:
        return dict(aggregate(self.table, ["feature"], "count(*)").collect())

    def _with_code(
        self, df: DataFrame, name: str, value_expr: str, code_col: str
    ) -> DataFrame:
        join_key = f"_{name}_key"
        feature_codes = self.table.where(f"feature = {literal(name)}")
        lookup_df = feature_codes.selectExpr(
            f"{_bounded_key_expr('category')} AS {join_key}", f"code AS {code_col}"
        )
        keyed_df = with_columns(df, **{join_key: _bounded_key_expr(value_expr)})
        if self._n_codes.get(name, 0) <= BROADCAST_ROWS:
            return keyed_df.join(lookup_df.hint("broadcast"), join_key, "left")
        with_row_ids = materialize(
            with_columns(keyed_df, _row="monotonically_increasing_id()")
        )
        return salted_lookup_join(with_row_ids, lookup_df, join_key, "_row").drop(
            "_row"
        )


def _bounded_key_expr(text: str) -> str:
    """Build a join key: the text if shorter than a SHA-256 digest, else its digest, so the two cannot collide."""
    return f"IF(octet_length({text}) < {_DIGEST_LENGTH}, {text}, sha2({text}, 256))"


def _collect_small_category_lists(
    categories_df: DataFrame, features: Sequence[str]
) -> dict[str, list[str] | None]:
    """Collect each feature's sorted categories, or None if they exceed the inline count or length limit."""
    first_categories = categories_df.selectExpr(
        "feature",
        "row_number() OVER (PARTITION BY feature ORDER BY category) AS place",
        f"IF(length(category) <= {MAX_INLINE_LENGTH}, category, NULL) AS short_category",
    ).where(f"place <= {MAX_INLINE_CATEGORIES + 1}")
    categories_by_feature = {name: [] for name in features}
    for feature, _, category in sorted(first_categories.collect()):
        categories_by_feature[feature].append(category)
    return {
        name: None if len(values) > MAX_INLINE_CATEGORIES or None in values else values
        for name, values in categories_by_feature.items()
    }
