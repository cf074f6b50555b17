"""DuckDB reference queries for the price jobs."""

from riskloom.plans.inputs_sql import (
    CLEAN_BARS,
    INDICATORS,
    IS_COMPLETE,
    PRICE_COLUMNS_SQL,
    check_report_sql,
    number,
)
from riskloom.vocabulary import PRICE_VALUES

_VALUE_HEADERS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def _parse_date(expr: str) -> str:
    return rf"IF(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d'), TRY_CAST({expr} AS DATE), NULL)"


def _cell_by_header(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


_FILES = rf"""
SELECT *, CASE
    WHEN coalesce(body, '') = '' OR list_max([len(string_split(line, ',')) FOR line IN data]) > len(header)
        THEN 'unreadable'
    WHEN NOT list_has_all(header, {["Price", *_VALUE_HEADERS]}) THEN 'missing_columns' END AS fault
FROM (SELECT *, string_split(lines[1], ',') AS header, [line FOR line IN lines[4:] IF line != ''] AS data
      FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM price_downloads))"""

_VALID_LINES = f"""
SELECT * FROM (
    SELECT download_id, replace(ticker, '.', '_') AS stock, {_parse_date(_cell_by_header("Price"))} AS trade_date, line_no,
           {", ".join(f"{number(_cell_by_header(header))} AS {name}" for header, name in zip(_VALUE_HEADERS, PRICE_VALUES))}
    FROM (SELECT download_id, ticker, header, string_split(unnest(data), ',') AS cells,
                 generate_subscripts(data, 1) AS line_no
          FROM ({_FILES}) WHERE fault IS NULL))
WHERE {IS_COMPLETE}"""

PRICE_DOWNLOAD_LANDING = f"""
WITH files AS (
    SELECT *, coalesce(list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume']) AND len(data) > 0, false) AS ok,
           [{_parse_date("split_part(line, ',', 1)")} FOR line IN data] AS dates
    FROM ({_FILES})),
landed AS (
    SELECT ticker, download_id, len(data) AS n_lines, (len(header) - 1)::INT AS n_columns,
           list_min(dates) AS first_date, list_max(dates) AS last_date
    FROM files WHERE ok QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, download_id DESC) = 1)
SELECT * FROM (
    SELECT ticker, replace(ticker, '.', '_') || '.csv' AS file_name, count(*) AS n_downloads,
           count(*) FILTER (NOT ok) AS n_rejected
    FROM files GROUP BY ticker) LEFT JOIN landed USING (ticker)"""

PRICE_FILES_CLEAN = f"""
SELECT * EXCLUDE (line_no) FROM ({_VALID_LINES})
QUALIFY line_no = min(line_no) OVER (PARTITION BY download_id, trade_date)"""

PRICE_FILES_REPORT = f"""
WITH usable AS (SELECT download_id, count(*) AS n, count(DISTINCT trade_date) AS days FROM ({_VALID_LINES}) GROUP BY 1)
SELECT download_id, ticker,
       coalesce(fault, CASE WHEN len(data) = 0 THEN 'no_rows' WHEN n IS NULL THEN 'no_usable_rows' ELSE 'ok' END)
           AS file_status,
       IF(fault IS NULL, len(data), NULL) AS rows_in,
       IF(fault IS NULL, len(data) - coalesce(n, 0), NULL) AS missing_dropped,
       IF(fault IS NULL, coalesce(n - days, 0), NULL) AS duplicates_dropped,
       IF(fault IS NULL, coalesce(days, 0), NULL) AS rows_out
FROM ({_FILES}) LEFT JOIN usable USING (download_id)"""

PRICE_BARS_CLEAN = CLEAN_BARS

_NON_MISSING_COUNTS = [f"count(*) FILTER (NOT isnan({name}))" for name in PRICE_VALUES]

PRICE_BARS_CHECKS = check_report_sql(
    {
        "not_empty": "SELECT count(*) = 0 FROM price_bars",
        "no_missing_values": f"SELECT 6 * count(*) - {' - '.join(_NON_MISSING_COUNTS)} FROM price_bars",
        "valid_dates": "SELECT count(*) - count(trade_date) FROM price_bars",
        "no_duplicate_keys": "SELECT count(*) - count(DISTINCT (stock, trade_date)) FROM price_bars",
        "no_duplicate_rows": "SELECT count(*) - count(DISTINCT price_bars) FROM price_bars",
        "no_empty_columns": f"""
            SELECT {" + ".join(f"({count_expr} = 0)::INT" for count_expr in ["count(trade_date)", *_NON_MISSING_COUNTS])} FROM price_bars""",
    }
)

PRICE_HISTORY_COVERAGE = f"""
SELECT stock, count(*) AS rows_in, count(*) - count(kept) AS missing_dropped,
       count(kept) - count(DISTINCT kept) AS duplicates_dropped, count(DISTINCT kept) AS rows_out,
       min(kept) AS first_date, max(kept) AS last_date
FROM (SELECT stock, IF({IS_COMPLETE}, trade_date, NULL) AS kept FROM price_bars) GROUP BY stock"""

PRICE_FEATURES = f"""
SELECT stock, trade_date, {PRICE_COLUMNS_SQL}, daily_return, log_return, sma_20, sma_50, ema_12, ema_26, rolling_volatility,
       month(trade_date)::INT AS trade_month, quarter(trade_date)::INT AS trade_quarter,
       (isodow(trade_date) - 1)::INT AS day_of_week
FROM ({INDICATORS}) WHERE bar_no >= 50"""

PRICE_FEATURE_PROFILE = f"""
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (stock, trade_date))::DOUBLE FROM ({PRICE_FEATURES}))
     UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name"""

STOCK_TRAINING_TABLE = f"""
SELECT stock, count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date, 0::BIGINT AS n_missing,
       count(*) OVER () AS table_stocks, (sum(count(*)) OVER ())::BIGINT AS table_rows
FROM ({PRICE_FEATURES}) GROUP BY stock"""
