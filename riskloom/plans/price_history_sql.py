"""DuckDB reference queries for the contents of the price history and feature store after their upserts."""

from riskloom.plans.inputs_sql import CLEAN_BARS, IS_COMPLETE
from riskloom.plans.prices_sql import PRICE_FEATURES, PRICE_FILES_CLEAN
from riskloom.vocabulary import PRICE_VALUES

PRICE_HISTORY_MERGE = f"""
WITH updates AS (
    SELECT bars.* FROM ({PRICE_FILES_CLEAN}) AS bars JOIN price_downloads USING (download_id)
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY fetched_at DESC, download_id DESC) = 1)
SELECT stock, trade_date, {", ".join(f"coalesce(u.{column}, s.{column}) AS {column}" for column in PRICE_VALUES)},
       download_id,
       CASE WHEN bar_id IS NULL THEN 'inserted' WHEN download_id IS NULL THEN 'kept'
            WHEN {" AND ".join(f"u.{column} = s.{column}" for column in PRICE_VALUES)} THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM updates AS u FULL JOIN ({CLEAN_BARS}) AS s USING (stock, trade_date)"""

PRICE_FEATURES_INCREMENTAL = f"""
WITH changed AS (
    SELECT stock, trade_date FROM price_bars WHERE {IS_COMPLETE} GROUP BY ALL
    HAVING min(bar_id) IS DISTINCT FROM min(bar_id) FILTER (received_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'))
SELECT stock, trade_date, daily_return, log_return, sma_20, sma_50, ema_12, ema_26, rolling_volatility,
       coalesce(trade_date >= change_date, false) AS refreshed
FROM ({PRICE_FEATURES})
     LEFT JOIN (SELECT stock, min(trade_date) AS change_date FROM changed GROUP BY stock) USING (stock)"""
