"""DuckDB reference queries for the price exploration jobs."""

from riskloom.plans.inputs_sql import (
    CLEAN_BARS,
    RETURNS,
    PRICE_COLUMNS_SQL,
    histogram_sql,
)

STOCK_PRICE_SUMMARY = f"""
SELECT stock, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({CLEAN_BARS}) UNPIVOT (x FOR column_name IN ({PRICE_COLUMNS_SQL})) GROUP BY stock, column_name"""

ALIGNED_PRICE_MATRIX = f"""
WITH bars AS ({CLEAN_BARS}),
grid AS (SELECT trade_date, unnest((SELECT list(DISTINCT stock) FROM bars)) AS stock FROM bars GROUP BY trade_date)
SELECT trade_date, count(adj_close) AS n_priced, list(adj_close ORDER BY stock) AS adj_closes
FROM grid LEFT JOIN bars USING (stock, trade_date) GROUP BY trade_date"""

PRICE_MATRIX_TILES = f"""
WITH bars AS ({CLEAN_BARS}),
bands AS (SELECT stock, ((row_number() OVER (ORDER BY stock) - 1) // 256)::INT AS band FROM bars GROUP BY stock),
grid AS (SELECT band, stock, unnest((SELECT list(DISTINCT trade_date) FROM bars)) AS trade_date FROM bands)
SELECT band, trade_date, count(adj_close) AS n_priced, list(adj_close ORDER BY stock) AS adj_closes
FROM grid LEFT JOIN bars USING (stock, trade_date) GROUP BY band, trade_date HAVING n_priced > 0"""

ALIGNED_DAILY_RETURNS = f"""
WITH bars AS ({RETURNS}),
grid AS (
    SELECT stock, trade_date FROM (SELECT stock, min(trade_date) AS listed FROM bars GROUP BY stock)
    JOIN (SELECT DISTINCT trade_date FROM bars) ON trade_date >= listed),
filled AS (
    SELECT stock, trade_date, adj_close,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY stock ORDER BY trade_date) AS carried
    FROM grid LEFT JOIN bars USING (stock, trade_date))
SELECT stock, trade_date, adj_close, adj_close / lag(adj_close) OVER by_date - 1 AS daily_return,
       carried / lag(carried) OVER by_date - 1 AS filled_return
FROM filled WINDOW by_date AS (PARTITION BY stock ORDER BY trade_date)"""

ALIGNED_ROLLING_VOLATILITY = f"""
SELECT stock, trade_date,
       IF(count(daily_return) OVER recent = 30, stddev_samp(daily_return) OVER recent, NULL) AS rolling_volatility
FROM ({ALIGNED_DAILY_RETURNS})
WINDOW recent AS (PARTITION BY stock ORDER BY trade_date ROWS 29 PRECEDING) QUALIFY adj_close IS NOT NULL"""

CUMULATIVE_RETURNS = f"""
SELECT stock, trade_date, daily_return,
       product(1 + daily_return) OVER (PARTITION BY stock ORDER BY trade_date) AS cumulative_return
FROM ({RETURNS})"""

PRICE_CORRELATION_MATRIX = f"""
WITH bars AS ({CLEAN_BARS})
SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS n_dates,
       IF(min(a.adj_close) < max(a.adj_close) AND min(b.adj_close) < max(b.adj_close),
          corr(a.adj_close, b.adj_close), NULL) AS correlation
FROM bars AS a JOIN bars AS b ON a.trade_date = b.trade_date AND a.stock < b.stock GROUP BY ALL"""

CORRELATED_PEERS = f"""
WITH pairs AS (SELECT * FROM ({PRICE_CORRELATION_MATRIX}) WHERE n_dates >= 30 AND correlation IS NOT NULL)
SELECT stock, peer, (row_number() OVER (PARTITION BY stock ORDER BY correlation DESC, peer))::INT AS peer_rank,
       n_dates, correlation
FROM (SELECT unnest([stock_a, stock_b]) AS stock, unnest([stock_b, stock_a]) AS peer, n_dates, correlation FROM pairs)
QUALIFY peer_rank <= 5"""

RETURN_HISTOGRAM = histogram_sql(
    f"SELECT stock, daily_return AS x FROM ({RETURNS})", "stock", 50, "n_returns"
)

_RETURNS_WITH_FENCES = f"""
WITH moves AS (SELECT stock, trade_date, daily_return FROM ({RETURNS}) WHERE bar_no > 1)
SELECT *, q25 - 1.5 * (q75 - q25) AS low, q75 + 1.5 * (q75 - q25) AS high
FROM moves JOIN (
    SELECT stock, quantile_cont(daily_return, 0.25) AS q25, quantile_cont(daily_return, 0.5) AS q50,
           quantile_cont(daily_return, 0.75) AS q75
    FROM moves GROUP BY stock) USING (stock)"""

RETURN_BOX_STATS = f"""
SELECT stock, count(*) AS n_returns, q25, q50, q75,
       least(q25, min(daily_return) FILTER (daily_return >= low)) AS whisker_low,
       greatest(q75, max(daily_return) FILTER (daily_return <= high)) AS whisker_high,
       count(*) FILTER (daily_return NOT BETWEEN low AND high) AS n_outliers
FROM ({_RETURNS_WITH_FENCES}) GROUP BY stock, q25, q50, q75"""

RETURN_OUTLIERS = f"""
SELECT stock, trade_date, daily_return, IF(daily_return > high, 'high', 'low') AS side,
       IF(daily_return > high, high, low) AS fence
FROM ({_RETURNS_WITH_FENCES}) WHERE daily_return NOT BETWEEN low AND high"""

RISK_RETURN_POINTS = f"""
SELECT stock, count(*) - 1 AS n_returns, avg(daily_return) * 252 AS annual_return,
       stddev_samp(daily_return) * sqrt(252) AS annual_volatility
FROM ({RETURNS}) GROUP BY stock"""
