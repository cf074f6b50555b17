"""DuckDB reference queries for the portfolio jobs."""

from riskloom.plans.inputs_sql import PREDICTIONS, RETURNS, trimmed
from riskloom.plans.stock_risk_sql import STOCK_RANKING_METRICS

_PICKS = """
SELECT risk_level, stock, (row_number() OVER (PARTITION BY risk_level ORDER BY min([turn, place])))::INT AS pick_no
FROM (SELECT risk_level, place, unnest(stocks) AS stock, generate_subscripts(stocks, 1) AS turn
      FROM (SELECT risk_level, unnest(recommended_sectors) AS sector,
                   generate_subscripts(recommended_sectors, 1) AS place
            FROM profile_rules) JOIN sector_stocks USING (sector))
GROUP BY risk_level, stock QUALIFY pick_no <= 5"""

LIVE_PROFILES = f"""
SELECT investor_id, prediction_id, predicted_at, level AS risk_level, confidence,
       min(predicted_at) OVER (PARTITION BY investor_id) AS first_predicted_at
FROM ({PREDICTIONS}) WHERE is_valid AND data_split = 'live' AND investor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY predicted_at DESC, prediction_id DESC) = 1"""

RULE_BASED_PORTFOLIOS = f"""
SELECT prediction_id, investor_id, level AS risk_level, round(confidence, 4) AS confidence, risk_description,
       investment_horizon, asset_allocation, recommended_sectors, coalesce(picks, []) AS recommended_stocks,
       investment_advice
FROM ({PREDICTIONS}) JOIN profile_rules AS rules ON level = rules.risk_level
     LEFT JOIN (SELECT risk_level AS level, list(stock ORDER BY pick_no) AS picks FROM ({_PICKS}) GROUP BY 1)
     USING (level)
WHERE is_valid"""

PORTFOLIO_INPUT_REJECTS = f"""
SELECT prediction_id, model_name, risk_level,
       CASE WHEN coalesce({trimmed("risk_level")}, '') = '' THEN 'empty_level' WHEN level IS NULL THEN 'unknown_level'
            WHEN confidence IS NULL THEN 'missing_confidence' ELSE 'confidence_out_of_range' END AS reason
FROM ({PREDICTIONS}) WHERE NOT is_valid"""

INVESTOR_STOCK_ALLOCATION = f"""
WITH lists AS (
    SELECT * REPLACE (CASE risk_level WHEN 'Low Risk' THEN 'Conservative' WHEN 'Medium Risk' THEN 'Moderate'
                                      ELSE 'Aggressive' END AS risk_level)
    FROM ({STOCK_RANKING_METRICS}) WHERE level_rank <= 5),
budgets AS (SELECT risk_level, unnest(asset_allocation, recursive := true) FROM profile_rules)
SELECT investor_id, stock, risk_level, level_rank, allocated,
       IF(latest_close > 0, floor(allocated / latest_close), NULL)::BIGINT AS shares,
       allocated * (1 + annual_return_pct / 100) AS expected_value
FROM (SELECT *, 100000 * pct / 100 / count(*) OVER (PARTITION BY investor_id) AS allocated
      FROM ({LIVE_PROFILES}) JOIN lists USING (risk_level) JOIN budgets USING (risk_level) WHERE asset = 'Stocks')"""

PROFILE_PICK_PERFORMANCE = f"""
SELECT picks.*, metrics.risk_level AS stock_level, annual_return_pct, annual_volatility_pct, score,
       coalesce(n, 0) AS n_portfolios
FROM ({_PICKS}) AS picks LEFT JOIN ({STOCK_RANKING_METRICS}) AS metrics USING (stock)
     LEFT JOIN (SELECT level, count(*) AS n FROM ({PREDICTIONS}) WHERE is_valid GROUP BY 1)
     ON level = picks.risk_level"""

ADVICE_TRACK_RECORD = f"""
WITH advice AS (
    SELECT *, (level IS DISTINCT FROM lag(level) OVER w)::INT AS opens
    FROM ({PREDICTIONS}) WHERE is_valid AND data_split = 'live' AND investor_id IS NOT NULL
    WINDOW w AS (PARTITION BY investor_id ORDER BY predicted_at, prediction_id)),
numbered AS (
    SELECT *, (sum(opens) OVER (PARTITION BY investor_id ORDER BY predicted_at, prediction_id))::BIGINT AS period_no
    FROM advice),
periods AS (
    SELECT investor_id, period_no, level AS risk_level, count(*) AS n_predictions, min(predicted_at) AS valid_from,
           lead(min(predicted_at)) OVER (PARTITION BY investor_id ORDER BY period_no) AS valid_to
    FROM numbered GROUP BY investor_id, period_no, level),
holdings AS (
    SELECT investor_id, period_no, stock, make_timestamp(epoch_us(valid_from))::DATE AS bought_on,
           coalesce(make_timestamp(epoch_us(valid_to))::DATE, DATE '9999-12-31' + 1) AS sold_on
    FROM periods JOIN ({_PICKS}) USING (risk_level)),
bars AS MATERIALIZED ({RETURNS}),
factors AS (
    SELECT investor_id, period_no, count(*) AS n, avg(sold.adj_close / bought.adj_close) AS growth
    FROM holdings AS h ASOF JOIN bars AS bought ON h.stock = bought.stock AND bought_on > bought.trade_date
         ASOF JOIN bars AS sold ON h.stock = sold.stock AND sold_on > sold.trade_date
    GROUP BY ALL)
SELECT periods.*, coalesce(n, 0)::INT AS n_priced, growth
FROM periods LEFT JOIN factors USING (investor_id, period_no)"""
