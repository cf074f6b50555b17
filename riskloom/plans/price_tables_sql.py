"""DuckDB reference queries for the versioned and bucketed price table jobs."""

from riskloom.plans.inputs_sql import (
    INDICATORS,
    RETURNS,
    PRICE_COLUMNS_SQL,
    STOCK_LEVELS,
)
from riskloom.plans.stock_risk_sql import STOCK_METRICS


def _release_changes_sql(*predicates: str) -> str:
    """Build a query summarising the current release after each run, given one filter on the bars per run."""
    releases_sql = " UNION ALL ".join(
        f"""SELECT {run_no} AS release_no, stock, trade_date, rolling_volatility, [{PRICE_COLUMNS_SQL}] AS six
        FROM ({INDICATORS.replace("FROM price_bars", f"FROM (FROM price_bars WHERE {predicate})")})
        WHERE bar_no >= 50"""
        for run_no, predicate in enumerate(predicates, start=1)
    )
    return f"""
WITH built AS MATERIALIZED ({releases_sql}),
runs AS (
    SELECT run_no::INT AS run_no, (SELECT max(release_no) FROM built WHERE release_no <= run_no) AS current_no,
           (SELECT max(release_no) FROM built WHERE release_no < run_no) AS earlier_no
    FROM generate_series(1, {len(predicates)}) AS numbers(run_no))
SELECT run_no, now.stock, now.release_no, count(*) AS n_rows, max(now.trade_date) AS last_date,
       avg(now.rolling_volatility) AS mean_volatility, count(*) FILTER (earlier.six IS NULL) AS n_added,
       count(*) FILTER (earlier.six != now.six) AS n_revised
FROM runs JOIN built AS now ON now.release_no = current_no
     LEFT JOIN built AS earlier
     ON earlier.release_no = earlier_no AND earlier.stock = now.stock AND earlier.trade_date = now.trade_date
GROUP BY ALL"""


_CUT_OFF_DATES = ("2025-11-01", "2026-01-01", "2020-01-01")

TRAINING_TABLE_RELEASE = _release_changes_sql("true")
TRAINING_TABLE_RELEASES = _release_changes_sql(
    *(f"epoch(received_at) < epoch(DATE '{cut_off}')" for cut_off in _CUT_OFF_DATES),
    "true",
)

BUCKETED_STOCK_METRICS = f"""
WITH warm AS (SELECT * FROM ({RETURNS}) WHERE bar_no >= 50),
falls AS (
    SELECT stock, max(1 - later.adj_close / earlier.adj_close) * 100 AS max_drawdown_pct
    FROM warm AS earlier JOIN warm AS later USING (stock) WHERE earlier.trade_date <= later.trade_date GROUP BY stock)
SELECT * FROM falls JOIN ({STOCK_METRICS}) USING (stock) LEFT JOIN ({STOCK_LEVELS}) USING (stock)"""
