"""DuckDB reference queries for the deterministic investor model jobs."""

from riskloom.plans.model_metrics_sql import (
    accuracy_gap_sql,
    agreement_sql,
    class_report,
    rank_auc_sql,
)
from riskloom.plans.scoring_sql import forest_predictions
from riskloom.vocabulary import ANSWERS, NUMERIC_ANSWERS

INVESTORS = "SELECT *, IF(surveyed_on < DATE '2025-01-01', 'train', 'test') AS data_split FROM labeled_investors"

INVESTOR_ANSWERS = f"""
SELECT investor_id AS id, data_split, unnest({list(ANSWERS)}) AS feature,
       unnest([{", ".join(f"{name}::VARCHAR" for name in ANSWERS)}]) AS answer
FROM ({INVESTORS})"""


def _code(column: str, fit_condition: str) -> str:
    categories = f"(SELECT list_sort(list(DISTINCT coalesce({column}, 'Missing'))) FROM investors WHERE {fit_condition})"
    return f"(coalesce(list_position({categories}, coalesce({column}, 'Missing')), 0) - 1)::INT"


INVESTOR_CATEGORY_ENCODING = f"""
WITH investors AS ({INVESTORS})
SELECT investor_id, data_split,
       {", ".join(x if x in NUMERIC_ANSWERS else f"{_code(x, "data_split = 'train'")} AS {x}" for x in ANSWERS)},
       {_code("investor_risk_level", "true")} AS label_code
FROM investors"""

INVESTOR_MODEL_EVALUATE = f"""
WITH scored AS MATERIALIZED (
    SELECT 'published' AS model_name, data_split, investor_risk_level AS actual_level, level, p
    FROM ({forest_predictions(INVESTOR_ANSWERS)}) JOIN ({INVESTORS}) ON id = investor_id),
tested AS (FROM scored WHERE data_split = 'test')
SELECT n_train, n_test, train_accuracy, test_accuracy, overfitting, precision_score AS precision_macro,
       recall_score AS recall_macro, f1_score AS f1_macro, macro_auc AS roc_auc_macro, cohen_kappa, matthews_corr
FROM ({accuracy_gap_sql("FROM scored")})
     LEFT JOIN (FROM ({class_report("FROM tested")}) WHERE class_name = 'macro avg') USING (model_name)
     LEFT JOIN (SELECT DISTINCT model_name, macro_auc FROM ({rank_auc_sql("FROM tested")})) USING (model_name)
     LEFT JOIN ({agreement_sql("FROM tested")}) USING (model_name)"""
