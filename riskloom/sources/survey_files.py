"""Parse survey exports: whole CSV files whose header spelling and column order vary from file to file."""

from pyspark.sql import DataFrame

from riskloom.frames import with_columns, with_columns_evaluated_once
from riskloom.functions.sql import array_of, literal, is_in
from riskloom.functions.text import snake_case
from riskloom.vocabulary import ANSWERS

# Cell values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# A record ends at the next unquoted line break, and a cell at the next unquoted comma.
# The quantifiers are possessive, so that cells of any length match without backtracking.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_CELL_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


def split_survey_files(files_df: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Replace each file's ``body`` with header metadata and an array of unparsed ``records``.

    A file is ``accepted`` if its header has every answer column, or at least one with ``allow_partial``.
    ``places`` holds each answer's column index. A rejected file has no records, and its ``n_records`` is 0.
    """
    is_accepted = f"size(missing_answers) < {len(ANSWERS) if allow_partial else 1}"
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    lines_df = with_columns_evaluated_once(
        files_df,
        lines=f"regexp_extract_all(coalesce(body, ''), {literal(_RECORD_PATTERN)}, 0)",
    )
    header_expr = f"transform({_split_cells('get(lines, 0)')}, heading -> {snake_case('heading')})"
    header_df = with_columns_evaluated_once(
        lines_df, header=f"coalesce({header_expr}, array())"
    )
    return with_columns(
        header_df, missing_answers=f"array_except({array_of(ANSWERS)}, header)"
    ).selectExpr(
        *passthrough_cols,
        f"{is_accepted} AS accepted",
        "missing_answers",
        f"bigint(IF({is_accepted}, size(lines) - 1, 0)) AS n_records",
        f"transform({array_of(ANSWERS)}, answer -> int(array_position(header, answer)) - 1) AS places",
        f"IF({is_accepted}, slice(lines, 2, size(lines)), array()) AS records",
    )


def explode_records(split_files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record with ``keep_cols`` and the answers, unquoted but not yet trimmed.

    ``keep_cols`` may include ``record_no``, the record's 1-based position in its file. Missing answers are null.
    """
    records_df = with_columns(
        split_files_df.selectExpr("*", "posexplode(records) AS (line, record)"),
        record_no="line + 1L",
    )
    ordered_cells = "transform(places, place -> get(cells, place))"
    unquoted_cells = f"""transform({ordered_cells}, cell ->
        IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))"""
    answers_expr = f"transform({unquoted_cells}, cell -> IF({is_in('cell', NULL_TOKENS)}, NULL, cell))"
    parsed_df = with_columns(
        with_columns_evaluated_once(records_df, cells=_split_cells("record")),
        answers=answers_expr,
    )
    return parsed_df.selectExpr(
        *keep_cols, *(f"answers[{i}] AS {answer}" for i, answer in enumerate(ANSWERS))
    )


def _split_cells(record: str) -> str:
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), {literal(_CELL_PATTERN)}, 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""
