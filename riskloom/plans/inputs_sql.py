"""DuckDB reference queries for the shared job inputs, and SQL-building helpers."""

from riskloom.vocabulary import ANSWERS, PRICE_VALUES

PRICE_COLUMNS_SQL = ", ".join(PRICE_VALUES)
ANSWER_COLUMNS_SQL = ", ".join(ANSWERS)
WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def trimmed(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(text: str) -> str:
    """Build an expression that parses trimmed text as a finite decimal number, or returns null."""
    cast_expr = f"TRY_CAST({trimmed(text)} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({trimmed(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({cast_expr}) THEN {cast_expr} END"


def unpivot_sql(
    table: str, columns: tuple[str, ...], value_template: str = "{}"
) -> str:
    """Build a query that unpivots the given columns into ``(column_name, x)`` rows."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {value_template.replace('{}', name)} AS x FROM {table}"
        for name in columns
    )


def histogram_sql(source_sql: str, group_col: str, bins: int, count_col: str) -> str:
    """Build a query for an equal-width histogram of ``x`` per group."""
    return f"""
WITH v AS (SELECT * FROM ({source_sql}) WHERE x IS NOT NULL),
extremes AS (SELECT {group_col}, min(x) AS lo, max(x) AS hi, IF(min(x) = max(x), 0.5, 0) AS pad FROM v GROUP BY 1),
counts AS (
    SELECT {group_col}, IF(lo = hi, {bins // 2}, least({bins - 1}, floor({bins} * (x - lo) / (hi - lo)))) AS bin_no,
           count(*) AS n
    FROM v JOIN extremes USING ({group_col}) GROUP BY ALL),
grid AS (SELECT {group_col}, lo - pad AS lo, hi + pad AS hi, unnest(range({bins})) AS bin_no FROM extremes)
SELECT {group_col}, grid.bin_no::INT AS bin_no, lo + grid.bin_no * (hi - lo) / {bins} AS bin_low,
       lo + (grid.bin_no + 1) * (hi - lo) / {bins} AS bin_high, coalesce(n, 0) AS {count_col}
FROM grid LEFT JOIN counts USING ({group_col}, bin_no)"""


def check_report_sql(violation_queries: dict[str, str]) -> str:
    """Build a report query with one row per quality check, given each check's violation count query."""
    rows = ", ".join(
        f"('{name}', ({query})::BIGINT)" for name, query in violation_queries.items()
    )
    return f"SELECT *, n_offending = 0 AS passed FROM (VALUES {rows}) AS t(check_name, n_offending)"


IS_COMPLETE = f"(trade_date IS NOT NULL AND {' AND '.join(f'isfinite({value})' for value in PRICE_VALUES)})"

CLEAN_BARS = f"""
SELECT stock, trade_date, bar_id, {PRICE_COLUMNS_SQL} FROM price_bars WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY bar_id) = 1"""

RETURNS = f"""
SELECT *, row_number() OVER w AS bar_no, adj_close / lag(adj_close) OVER w - 1 AS daily_return,
       ln(adj_close / lag(adj_close) OVER w) AS log_return
FROM ({CLEAN_BARS}) WHERE adj_close > 0 WINDOW w AS (PARTITION BY stock ORDER BY trade_date)"""

INDICATORS = f"""
SELECT *,
    IF(bar_no >= 20, avg(adj_close) OVER (w ROWS 19 PRECEDING), NULL) AS sma_20,
    IF(bar_no >= 50, avg(adj_close) OVER (w ROWS 49 PRECEDING), NULL) AS sma_50,
    list_reduce(list(adj_close) OVER w, lambda e, p: 2 / 13 * p + 11 / 13 * e) AS ema_12,
    list_reduce(list(adj_close) OVER w, lambda e, p: 2 / 27 * p + 25 / 27 * e) AS ema_26,
    IF(bar_no > 30, stddev_samp(daily_return) OVER (w ROWS 29 PRECEDING), NULL) AS rolling_volatility
FROM ({RETURNS}) WINDOW w AS (PARTITION BY stock ORDER BY trade_date)"""

STOCK_LEVELS = """
SELECT stock, first(risk_level ORDER BY labeled_on, risk_level) AS risk_level
FROM stock_labels WHERE risk_level IS NOT NULL GROUP BY stock"""

PREDICTIONS = f"""
SELECT *, coalesce(level IS NOT NULL AND confidence BETWEEN 0 AND 1, false) AS is_valid FROM (
    SELECT DISTINCT *, CASE lower({trimmed("risk_level")})
        WHEN 'conservative' THEN 'Conservative' WHEN 'moderate' THEN 'Moderate' WHEN 'aggressive' THEN 'Aggressive'
    END AS level FROM prediction_log)"""
