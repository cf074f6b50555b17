"""DuckDB reference queries for the expected output of the survey export and investor feature jobs."""

from riskloom.plans.inputs_sql import (
    ANSWER_COLUMNS_SQL,
    WHITESPACE_PATTERN,
    number,
    trimmed,
)
from riskloom.vocabulary import (
    ANSWERS,
    CATEGORICAL_ANSWERS,
    NUMERIC_ANSWERS,
    PREFERENCE_FEATURES,
)

_CLEAN_HEADER_CELL = trimmed(r"regexp_replace(cell, '[^\pL\pN_\t-\r\x85\pZ]', '', 'g')")

_LINES = r"""
SELECT file_id, line_no, [
    IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT file_id, regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+') AS lines FROM survey_files))
WHERE line != chr(13)"""

_HEADERS = f"""
SELECT file_id, [regexp_replace(lower({_CLEAN_HEADER_CELL}), '{WHITESPACE_PATTERN}+', '_', 'g') FOR cell IN cells] AS header
FROM ({_LINES}) WHERE line_no = 1"""

SURVEY_RECORDS = f"""
SELECT file_id, {", ".join(f"kept[list_position(header, '{name}')] AS {name}" for name in ANSWERS)}
FROM (SELECT file_id, [IF(cell IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, cell)
                       FOR cell IN cells] AS kept
      FROM ({_LINES}) WHERE line_no > 1) JOIN ({_HEADERS}) USING (file_id)
WHERE list_has_all(header, {list(ANSWERS)})"""

SURVEY_FILES_CLEAN = f"""
SELECT {", ".join(f"{trimmed(name)} AS {name}" for name in ANSWERS)}
FROM (SELECT DISTINCT {ANSWER_COLUMNS_SQL} FROM ({SURVEY_RECORDS}))"""

SURVEY_FILES_REPORT = f"""
SELECT file_id, coalesce(list_has_all(header, {list(ANSWERS)}), false) AS accepted,
       [name FOR name IN {list(ANSWERS)} IF NOT coalesce(list_contains(header, name), false)] AS missing_answers,
       coalesce(n, 0) AS n_records
FROM survey_files LEFT JOIN ({_HEADERS}) USING (file_id)
     LEFT JOIN (SELECT file_id, count(*) AS n FROM ({SURVEY_RECORDS}) GROUP BY file_id) USING (file_id)"""


def _normalize_text(column: str) -> str:
    if column in NUMERIC_ANSWERS:
        return number(column)
    tokens = rf"regexp_extract_all({trimmed(column)}, '\pL+|\PL+')"
    return f"nullif(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], ''), '')"


def _normalize_yes_no(column: str) -> str:
    if column in NUMERIC_ANSWERS:
        return column
    return f"""CASE WHEN {column} IS NULL OR NOT bool_and({column} IN ('Yes', 'Y', 'True', 'No', 'N', 'False')) OVER ()
                    THEN {column} WHEN {column} IN ('Yes', 'Y', 'True') THEN 'Yes' ELSE 'No' END"""


_AVENUES = "[mutual_funds, equity_market, government_bonds, fixed_deposits, ppf, gold]"

INVESTOR_FEATURES = f"""
WITH typed AS (SELECT response_id, {", ".join(f"{_normalize_text(name)} AS {name}" for name in ANSWERS)} FROM survey_responses),
unified AS (SELECT response_id, {", ".join(f"{_normalize_yes_no(name)} AS {name}" for name in ANSWERS)} FROM typed)
SELECT *, coalesce(list_sum({_AVENUES}), 0) AS total_investment_score,
       coalesce(list_sum([government_bonds, fixed_deposits, ppf]), 0) AS preferred_safe_assets,
       equity_market + IF(stock_market = 'Yes', 1, 0) AS preferred_market_assets,
       len([rating FOR rating IN {_AVENUES} IF rating > 0])::INT AS investment_diversification_score,
       CASE WHEN age BETWEEN 0 AND 25 THEN 'Young' WHEN age BETWEEN 25 AND 50 THEN 'Adult'
            WHEN age BETWEEN 50 AND 150 THEN 'Senior' END AS age_group
FROM (SELECT min(response_id) AS response_id, {ANSWER_COLUMNS_SQL} FROM unified GROUP BY ALL)"""

INVESTOR_TRAINING_TABLE = f"WITH features AS MATERIALIZED ({INVESTOR_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, {name in PREFERENCE_FEATURES} AS is_engineered,
           count(*) AS n_rows, count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct,
           {name in (*CATEGORICAL_ANSWERS, "age_group")} AND n_distinct / n_rows <= 0.5 AS is_category
    FROM features"""
    for position, name in enumerate((*ANSWERS, *PREFERENCE_FEATURES), start=1)
)
