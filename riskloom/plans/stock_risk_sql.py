"""DuckDB reference queries for the expected output of the stock risk and recommendation jobs."""

from riskloom.plans.inputs_sql import RETURNS, STOCK_LEVELS, check_report_sql

STOCK_METRICS = f"""
SELECT *, annual_return_pct / IF(annual_volatility_pct = 0, 1e-9, annual_volatility_pct) AS score FROM (
    SELECT stock, count(*) AS n_rows,
           (last(adj_close ORDER BY trade_date) / first(adj_close ORDER BY trade_date) - 1) * 100 AS total_return_pct,
           avg(daily_return) * 252 * 100 AS annual_return_pct,
           stddev_samp(daily_return) * sqrt(252) * 100 AS annual_volatility_pct, max(trade_date) AS latest_date,
           last(close_price ORDER BY trade_date) AS latest_close,
           last(adj_close ORDER BY trade_date) AS latest_adj_close
    FROM ({RETURNS}) WHERE bar_no >= 50 GROUP BY stock HAVING count(*) >= 2)"""


def _z_score(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0)"


STOCK_RISK_METRICS = f"""
SELECT stock, n_rows, total_return_pct, annual_volatility_pct,
       {_z_score("total_return_pct")} AS return_z, {_z_score("annual_volatility_pct")} AS volatility_z
FROM ({STOCK_METRICS})"""

STOCK_RANKING_METRICS = f"""
SELECT stock, risk_level, annual_return_pct, annual_volatility_pct, score, latest_date, latest_close, latest_adj_close,
       IF(risk_level IS NULL, NULL, row_number() OVER (PARTITION BY risk_level ORDER BY score DESC, stock))::INT
           AS level_rank
FROM ({STOCK_METRICS}) LEFT JOIN ({STOCK_LEVELS}) USING (stock)"""

_BUY_LISTS = f"""
SELECT *, IF(latest_close > 0, floor(allocated / latest_close), NULL)::BIGINT AS shares,
       allocated - shares * latest_close AS remaining_cash, allocated * (1 + annual_return_pct / 100) AS expected_value
FROM (SELECT *, 100000 / count(*) OVER (PARTITION BY risk_level) AS allocated
      FROM ({STOCK_RANKING_METRICS}) WHERE level_rank <= 5)"""

STOCK_RECOMMENDATIONS = f"""
SELECT level_rank AS stock_rank, * EXCLUDE (level_rank, risk_level, latest_date)
FROM ({_BUY_LISTS}) WHERE risk_level = 'Medium Risk'"""

ALLOCATION_TOTALS = f"""
SELECT risk_level, count(*)::INT AS n_stocks, sum(allocated) AS total_invested,
       coalesce(sum(remaining_cash), 0) AS total_remaining_cash,
       sum(expected_value) + total_remaining_cash AS total_expected_value
FROM ({_BUY_LISTS}) GROUP BY risk_level"""

LABELED_PRICE_PANEL = f"""
SELECT stock, trade_date, adj_close, daily_return, risk_level
FROM ({RETURNS}) LEFT JOIN ({STOCK_LEVELS}) USING (stock) WHERE bar_no >= 50"""

STOCK_LABEL_CHECKS = check_report_sql(
    {
        "no_missing_label": "SELECT count(*) FROM stock_labels WHERE risk_level IS NULL",
        "one_label_per_stock": """
            SELECT count(*) FROM (SELECT stock FROM stock_labels GROUP BY 1 HAVING count(DISTINCT risk_level) != 1)""",
        "three_labels": "SELECT 3 - count(DISTINCT risk_level) FROM stock_labels",
        "no_duplicate_keys": "SELECT count(*) - count(DISTINCT (stock, labeled_on)) FROM stock_labels",
        "all_bars_labeled": f"SELECT count(*) FROM price_bars ANTI JOIN ({STOCK_LEVELS}) USING (stock)",
    }
)

STOCKS_PER_RISK_LEVEL = f"""
SELECT name AS risk_level, count(stock) AS n_rows, count(DISTINCT stock) AS n_stocks,
       list_sort(list_distinct(list(stock))) AS stocks
FROM unnest(['Low Risk', 'Medium Risk', 'High Risk', 'Unlabeled']) AS levels(name)
     LEFT JOIN ({LABELED_PRICE_PANEL}) ON name = coalesce(risk_level, 'Unlabeled')
GROUP BY name"""

RISK_LEVEL_ROSTER = f"""
SELECT risk_level, stock, n_rows, row_number() OVER (PARTITION BY risk_level ORDER BY stock) AS position,
       count(*) OVER (PARTITION BY risk_level) AS level_stocks,
       (sum(n_rows) OVER (PARTITION BY risk_level))::BIGINT AS level_rows
FROM (SELECT coalesce(risk_level, 'Unlabeled') AS risk_level, stock, count(*) AS n_rows
      FROM ({LABELED_PRICE_PANEL}) GROUP BY ALL)"""

RECOMMENDATION_BACKTEST = f"""
WITH bars AS ({RETURNS}),
periods AS (
    SELECT max(trade_date) AS buy_date, lead(max(trade_date)) OVER (ORDER BY max(trade_date)) AS sell_date
    FROM bars GROUP BY last_day(trade_date) QUALIFY sell_date IS NOT NULL),
known AS (
    SELECT buy_date, sell_date, stock, avg(daily_return) * 252 * 100 AS annual_return_pct,
           stddev_samp(daily_return) * sqrt(252) * 100 AS volatility, arg_max(adj_close, trade_date) AS bought_at
    FROM periods JOIN bars ON trade_date <= buy_date WHERE bar_no >= 50
    GROUP BY buy_date, sell_date, stock HAVING count(*) >= 2 AND max(trade_date) = buy_date),
levels AS (
    SELECT buy_date, stock, first(risk_level ORDER BY labeled_on, risk_level) AS risk_level
    FROM periods JOIN stock_labels ON labeled_on <= buy_date WHERE risk_level IS NOT NULL GROUP BY buy_date, stock),
sales AS (
    SELECT buy_date, stock, arg_max(adj_close, trade_date) AS sold_at
    FROM periods JOIN bars ON trade_date <= sell_date GROUP BY buy_date, stock),
competitors AS (
    SELECT *, annual_return_pct / IF(volatility = 0, 1e-9, volatility) AS score,
           (sold_at / bought_at - 1) * 100 AS realised_return_pct
    FROM known JOIN levels USING (buy_date, stock) JOIN sales USING (buy_date, stock)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY buy_date, risk_level ORDER BY score DESC, stock))::INT AS stock_rank,
           avg(realised_return_pct) OVER (PARTITION BY buy_date, risk_level) AS level_return_pct
    FROM competitors)
SELECT buy_date, sell_date, risk_level, stock_rank, stock, score, annual_return_pct, realised_return_pct,
       avg(realised_return_pct) OVER (PARTITION BY buy_date, risk_level) AS list_return_pct, level_return_pct
FROM ranked WHERE stock_rank <= 5"""
