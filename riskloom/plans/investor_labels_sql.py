"""DuckDB reference queries for the rule scoring and labelling jobs."""

from riskloom.operators.risk_rules import RULE_COLUMNS
from riskloom.plans.inputs_sql import histogram_sql
from riskloom.plans.surveys_sql import INVESTOR_FEATURES

SURVEY_TEXT_CLASSES = """
SELECT response_id,
    CASE WHEN len(years) > 0 THEN
             CASE WHEN regexp_matches(horizon, 'more than|above|greater') OR list_max(years) >= 5 THEN 'long'
                  WHEN list_max(years) <= 3 THEN 'short' ELSE 'medium' END
         WHEN regexp_matches(horizon, 'more than|above|long') THEN 'long'
         WHEN contains(horizon, 'short') THEN 'short'
         WHEN regexp_matches(horizon, 'medium|moderate') THEN 'medium' ELSE 'unknown' END AS duration_class,
    CASE WHEN regexp_matches(aim, 'capital appreciation|wealth creation|growth|aggressive') THEN 'growth'
         WHEN regexp_matches(aim, 'income|saving|preservation|safety|secure') THEN 'income'
         ELSE 'unknown' END AS objective_class,
    coalesce(list_avg(regexp_extract_all(expect, '-?[0-9]+[.]?[0-9]*')::DOUBLE[]), 0) AS expected_return
FROM (SELECT *, lower(duration) AS horizon, lower(objective) AS aim,
             regexp_extract_all(duration, '-?[0-9]+[.]?[0-9]*')::DOUBLE[] AS years
      FROM survey_responses)"""

INVESTOR_RULE_SCORES = f"""
SELECT *, {" + ".join(RULE_COLUMNS)} AS raw_score,
       abs(raw_score) / ({" + ".join(f"abs({rule})" for rule in RULE_COLUMNS)} + 1e-9) AS signal_agreement,
       CASE WHEN signal_agreement >= 0.75 THEN 'High' WHEN signal_agreement >= 0.4 THEN 'Medium' ELSE 'Low' END
           AS advisor_confidence,
       raw_score * (0.5 + 0.5 * signal_agreement) AS rule_score
FROM (
    SELECT response_id,
        2 * coalesce(equity_market, 0) + 1.5 * coalesce(mutual_funds, 0) + 0.25 * coalesce(gold, 0)
            - 0.5 * preferred_safe_assets AS rule_preference,
        1.5 * coalesce(preferred_market_assets, 0) AS rule_market,
        0 - preferred_safe_assets AS rule_safe,
        investment_diversification_score / 2 AS rule_diversification,
        (CASE duration_class WHEN 'long' THEN 2 WHEN 'short' THEN -2 ELSE 0 END)::DOUBLE AS rule_duration,
        (CASE objective_class WHEN 'growth' THEN 2 WHEN 'income' THEN -2 ELSE 0 END)::DOUBLE AS rule_objective,
        0.05 * expected_return AS rule_expected_return,
        (CASE age_group WHEN 'Young' THEN 1 WHEN 'Senior' THEN -1 ELSE 0 END)::DOUBLE AS rule_age_group
    FROM ({INVESTOR_FEATURES}) JOIN ({SURVEY_TEXT_CLASSES}) USING (response_id))"""

RULE_CONTRIBUTION_SUMMARY = f"""
SELECT tier AS advisor_confidence, count(response_id) AS n_investors,
       {", ".join(f"avg({name}) AS {name}" for name in (*RULE_COLUMNS, "signal_agreement"))}
FROM unnest(['High', 'Medium', 'Low', 'All']) AS tiers(tier)
     LEFT JOIN ({INVESTOR_RULE_SCORES}) ON tier IN ('All', advisor_confidence)
GROUP BY tier"""


def _quantile_sql(numerator: int, denominator: int) -> str:
    scaled_index = f"((len(xs) - 1) * {numerator})"
    lower = f"xs[{scaled_index} // {denominator} + 1]"
    upper = f"xs[({scaled_index} + {denominator - 1}) // {denominator} + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % {denominator} / {denominator}))"


INVESTOR_TERCILE_LABELS = f"""
WITH scores AS MATERIALIZED ({INVESTOR_RULE_SCORES}),
cuts AS (
    SELECT IF(list_unique([xs[1], {_quantile_sql(1, 3)}, {_quantile_sql(2, 3)}, xs[-1]]) = 4,
              [{_quantile_sql(1, 3)}, {_quantile_sql(2, 3)}], [{_quantile_sql(33, 100)}, {_quantile_sql(66, 100)}]) AS cut
    FROM (SELECT list(rule_score ORDER BY rule_score) AS xs FROM scores))
SELECT *, CASE WHEN rule_score <= lower_cut THEN 'Conservative' WHEN rule_score <= upper_cut THEN 'Moderate'
               ELSE 'Aggressive' END AS investor_risk_level
FROM (SELECT response_id, rule_score, (SELECT cut[1] FROM cuts) AS lower_cut, (SELECT cut[2] FROM cuts) AS upper_cut
      FROM scores)"""

RISK_SCORE_DISTRIBUTION = f"""
SELECT name AS investor_risk_level, count(x) AS n_investors, min(x) AS min_score, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_score, avg(x) AS mean_score,
       stddev_samp(x) AS std_score
FROM unnest(['Conservative', 'Moderate', 'Aggressive', 'All']) AS levels(name)
     LEFT JOIN (SELECT *, rule_score AS x FROM ({INVESTOR_TERCILE_LABELS})) ON name IN ('All', investor_risk_level)
GROUP BY name"""

RISK_SCORE_HISTOGRAM = histogram_sql(
    f"SELECT *, rule_score AS x FROM ({INVESTOR_TERCILE_LABELS})",
    "investor_risk_level",
    20,
    "n_investors",
)
