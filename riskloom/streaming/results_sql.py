"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from riskloom.plans.inputs_sql import (
    ANSWER_COLUMNS_SQL,
    CLEAN_BARS,
    INDICATORS,
    IS_COMPLETE,
    PREDICTIONS,
)
from riskloom.plans.portfolios_sql import LIVE_PROFILES
from riskloom.plans.scoring_sql import INVESTOR_RISK_PREDICT
from riskloom.plans.surveys_sql import SURVEY_FILES_REPORT, SURVEY_RECORDS

LIVE_PRICES = f"""
SELECT * FROM ({CLEAN_BARS}) JOIN (
    SELECT stock, trade_date, min(received_at) AS first_received, max(received_at) AS last_received
    FROM price_bars WHERE {IS_COMPLETE} GROUP BY ALL) USING (stock, trade_date)"""

LATEST_FEATURES = f"""
SELECT stock, bar_no AS n_bars, trade_date, adj_close, daily_return, sma_20, sma_50, ema_12, ema_26, rolling_volatility
FROM ({INDICATORS}) QUALIFY bar_no = max(bar_no) OVER (PARTITION BY stock)"""

NEW_RECORDS_PER_FILE = f"""
WITH firsts AS (
    SELECT first(file_id ORDER BY uploaded_at, file_id) AS file_id
    FROM ({SURVEY_RECORDS}) JOIN survey_files USING (file_id) GROUP BY {ANSWER_COLUMNS_SQL})
SELECT file_id, accepted, n_records, coalesce(n, 0) AS n_new
FROM ({SURVEY_FILES_REPORT}) LEFT JOIN (SELECT file_id, count(*) AS n FROM firsts GROUP BY 1) USING (file_id)"""

ANSWERED_REQUESTS = f"""
SELECT request_id, requests.investor_id, risk_level IS NOT NULL AS accepted, risk_level, confidence, investment_horizon
FROM (SELECT DISTINCT request_id, investor_id FROM scoring_requests) AS requests
     LEFT JOIN ({INVESTOR_RISK_PREDICT}) USING (request_id) LEFT JOIN profile_rules USING (risk_level)"""

INVESTOR_PROFILES = f"""
SELECT investor_id, prediction_id, predicted_at, risk_level, confidence, investment_horizon, first_predicted_at
FROM ({LIVE_PROFILES}) LEFT JOIN profile_rules USING (risk_level)"""

DAILY_MODEL_METRICS = f"""
SELECT model_name, make_timestamp(epoch_us(predicted_at))::DATE AS prediction_day,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND level = 'Conservative') AS n_conservative,
       count(*) FILTER (is_valid AND level = 'Moderate') AS n_moderate,
       count(*) FILTER (is_valid AND level = 'Aggressive') AS n_aggressive,
       avg(confidence) FILTER (is_valid) AS mean_confidence,
       avg((level = actual_level)::INT) FILTER (is_valid) AS accuracy
FROM ({PREDICTIONS}) GROUP BY ALL"""
