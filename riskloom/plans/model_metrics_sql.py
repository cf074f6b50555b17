"""DuckDB reference queries for the model metric jobs."""

from riskloom.plans.inputs_sql import PREDICTIONS
from riskloom.vocabulary import INVESTOR_CLASSES

_CLASSES = list(INVESTOR_CLASSES)


def _margins(predictions_sql: str) -> str:
    return f"""
SELECT model_name, class_name, count(*) FILTER (actual_level = class_name) AS t,
       count(*) FILTER (level = class_name) AS p, count(*) FILTER (level = class_name AND actual_level = level) AS c
FROM (SELECT model_name, actual_level, level, unnest({_CLASSES}) AS class_name FROM ({predictions_sql})) GROUP BY ALL"""


def class_report(predictions_sql: str) -> str:
    """Build the classification report query from ``model_name``, ``actual_level`` and the predicted ``level``."""
    return f"""
WITH classes AS (
    SELECT *, IF(p = 0, 0, c / p) AS prec, IF(t = 0, 0, c / t) AS rec,
           IF(c = 0, 0, 2 * prec * rec / (prec + rec)) AS f1
    FROM ({_margins(predictions_sql)}) WHERE t + p > 0)
SELECT * FROM (
    SELECT model_name, class_name, prec AS precision_score, rec AS recall_score, f1 AS f1_score, t AS n_actual
    FROM classes
    UNION ALL SELECT model_name, 'macro avg', avg(prec), avg(rec), avg(f1), sum(t)::BIGINT FROM classes GROUP BY 1
    UNION ALL SELECT model_name, 'weighted avg', wavg(prec, t), wavg(rec, t), wavg(f1, t), sum(t)::BIGINT
              FROM classes GROUP BY 1)
JOIN (SELECT model_name, sum(c) / sum(t) AS accuracy FROM classes GROUP BY 1) USING (model_name)"""


def agreement_sql(predictions_sql: str) -> str:
    """Build the query for Cohen's kappa and the Matthews coefficient, from the same columns as ``class_report``."""
    return f"""
SELECT model_name, n::BIGINT AS n_predictions, (c * n - pt) / nullif(n * n - pt, 0) AS cohen_kappa,
       coalesce((c * n - pt) / nullif(sqrt((n * n - pp) * (n * n - tt)), 0), 0) AS matthews_corr
FROM (SELECT model_name, sum(t) AS n, sum(c) AS c, sum(p * t) AS pt, sum(p * p) AS pp, sum(t * t) AS tt
      FROM ({_margins(predictions_sql)}) GROUP BY model_name)"""


def accuracy_gap_sql(predictions_sql: str) -> str:
    """Build the train and test accuracy query, from the same columns as ``class_report`` plus ``data_split``."""
    return f"""
SELECT model_name, count(*) FILTER (data_split = 'train') AS n_train, count(*) FILTER (data_split = 'test') AS n_test,
       avg((level = actual_level)::INT) FILTER (data_split = 'train') AS train_accuracy,
       avg((level = actual_level)::INT) FILTER (data_split = 'test') AS test_accuracy,
       train_accuracy - test_accuracy AS gap, gap > 0.1 AS overfitting
FROM ({predictions_sql}) WHERE data_split IN ('train', 'test') GROUP BY model_name"""


def rank_auc_sql(scores_sql: str) -> str:
    """Build the rank-sum ROC-AUC query from ``model_name``, ``actual_level`` and the class probabilities ``p``."""
    return f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, class_name ORDER BY x)
              + (count(*) OVER (PARTITION BY model_name, class_name, x) - 1) / 2 AS mid_rank
    FROM (SELECT model_name, actual_level, unnest({_CLASSES}) AS class_name, unnest(p) AS x FROM ({scores_sql})))
SELECT *, IF(count(auc) OVER (PARTITION BY model_name) = 3, avg(auc) OVER (PARTITION BY model_name), NULL) AS macro_auc
FROM (SELECT model_name, class_name, count(*) FILTER (actual_level = class_name) AS n_positive,
             count(*) - n_positive AS n_negative,
             (sum(mid_rank) FILTER (actual_level = class_name) - n_positive * (n_positive + 1) / 2)
                 / nullif(n_positive * n_negative, 0) AS auc
      FROM ranked GROUP BY model_name, class_name)"""


_LABELLED_PREDICTIONS = f"SELECT * FROM ({PREDICTIONS}) WHERE actual_level IS NOT NULL AND level IS NOT NULL"
_TEST_PREDICTIONS = f"{_LABELLED_PREDICTIONS} AND data_split = 'test'"

CONFUSION_MATRIX = f"""
SELECT model_name, truth AS actual_level, guess AS predicted_level,
       count(*) FILTER (t.actual_level = truth AND level = guess) AS n_predictions
FROM (SELECT *, unnest({_CLASSES}) AS guess FROM (SELECT *, unnest({_CLASSES}) AS truth FROM ({_TEST_PREDICTIONS}))) AS t
GROUP BY model_name, truth, guess"""

CLASSIFICATION_REPORT = class_report(_TEST_PREDICTIONS)

AGREEMENT_METRICS = agreement_sql(_TEST_PREDICTIONS)

OVERFIT_GAP = accuracy_gap_sql(_LABELLED_PREDICTIONS)

ROC_AUC_ONE_VS_REST = rank_auc_sql(
    f"""
SELECT model_name, actual_level, [probabilities.aggressive, probabilities.conservative, probabilities.moderate] AS p
FROM ({PREDICTIONS})
WHERE data_split = 'test' AND actual_level IS NOT NULL AND isfinite(p[1]) AND isfinite(p[2]) AND isfinite(p[3])"""
)
