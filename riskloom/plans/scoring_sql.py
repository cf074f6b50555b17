"""DuckDB reference queries for the request validation and scoring jobs."""

from riskloom.plans.inputs_sql import number, trimmed
from riskloom.sources.questionnaires import FORBIDDEN_KEYS
from riskloom.vocabulary import (
    ANSWERS,
    CATEGORICAL_ANSWERS,
    INVESTOR_CLASSES,
    NUMERIC_ANSWERS,
)

_JSON_PATH = """'$."' || name || '"'"""
_TEXT = f"json_extract_string(body, {_JSON_PATH})"
_TYPE = f"json_type(body, {_JSON_PATH})"

_OFFENDING_KEYS = {
    "missing_key": f"[name FOR name IN {list(ANSWERS)} IF NOT list_contains(json_keys(body), name)]",
    "forbidden_key": f"[name FOR name IN json_keys(body) IF name IN {FORBIDDEN_KEYS}]",
    "unexpected_key": f"[name FOR name IN json_keys(body) IF name NOT IN {ANSWERS}]",
    "null_value": f"[name FOR name IN {list(ANSWERS)} IF {_TYPE} = 'NULL']",
    "not_numeric": f"[name FOR name IN {list(NUMERIC_ANSWERS)} IF ({number(_TEXT)}) IS NULL]",
    "not_text": f"[name FOR name IN {list(CATEGORICAL_ANSWERS)} IF {_TYPE} != 'VARCHAR']",
}

VALIDATED_REQUESTS = f"""
SELECT request_id, investor_id, body,
       CASE WHEN body IS NULL THEN 'not_object'
            {" ".join(f"WHEN len({verdict}) > 0 THEN '{verdict}'" for verdict in _OFFENDING_KEYS)} ELSE 'valid'
       END AS verdict,
       CASE verdict {" ".join(f"WHEN '{verdict}' THEN list_sort({verdict})" for verdict in _OFFENDING_KEYS)} ELSE []
       END AS offending_keys
FROM (SELECT *, {", ".join(f"{keys_expr} AS {verdict}" for verdict, keys_expr in _OFFENDING_KEYS.items())}
      FROM (SELECT DISTINCT *, IF(TRY(json_type(payload)) = 'OBJECT', payload, NULL) AS body FROM scoring_requests))"""

SCORING_REQUEST_VALIDATION = (
    f"SELECT request_id, verdict, offending_keys FROM ({VALIDATED_REQUESTS})"
)

_VALID_ANSWERS = f"""
SELECT request_id AS id, name AS feature, {_TEXT} AS answer
FROM (SELECT request_id, body, unnest({list(ANSWERS)}) AS name FROM ({VALIDATED_REQUESTS}) WHERE verdict = 'valid')"""

UNSEEN_CATEGORY_REPORT = f"""
SELECT feature, answer, count(*) AS n_requests,
       min(list_min([c FOR c IN choices IF lower({trimmed("c")}) = lower({trimmed("answer")})])) AS near_choice
FROM ({_VALID_ANSWERS}) JOIN form_fields USING (feature)
WHERE feature IN {CATEGORICAL_ANSWERS} AND NOT list_contains(choices, answer) GROUP BY feature, answer"""


def encode_answers(answers_sql: str) -> str:
    """Build a query that encodes each (id, feature, answer) row as ``x``, its numeric value or category code."""
    return f"""
SELECT id, feature, IF(feature IN {NUMERIC_ANSWERS}, {number("answer")},
                       coalesce(list_position(list_sort(choices), answer), 0) - 1) AS x
FROM ({answers_sql}) JOIN form_fields USING (feature)"""


def forest_predictions(answers_sql: str) -> str:
    """Build a query for each id's class probabilities ``p`` and ``level`` from (id, feature, answer) rows."""
    probabilities_sql = ", ".join(
        f"avg(class_counts[{i}] / list_sum(class_counts) ORDER BY tree_id)"
        for i in (1, 2, 3)
    )
    return f"""
WITH RECURSIVE cells AS MATERIALIZED ({encode_answers(answers_sql)}),
nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2) FROM forest_trees),
walk(id, tree_id, node) AS (
    SELECT id, unnest((SELECT list(tree_id) FROM forest_trees)), 0 FROM (SELECT DISTINCT id FROM cells)
    UNION ALL
    SELECT id, tree_id, IF(x <= threshold, left_child, right_child)
    FROM walk JOIN nodes USING (tree_id, node) JOIN cells USING (id, feature))
SELECT id, [{probabilities_sql}] AS p, {list(INVESTOR_CLASSES)}[list_position(p, list_max(p))] AS level
FROM walk JOIN nodes USING (tree_id, node) WHERE left_child IS NULL GROUP BY id"""


INVESTOR_RISK_PREDICT = f"""
SELECT DISTINCT request_id, investor_id, level AS risk_level, round(list_max(p), 4) AS confidence
FROM ({forest_predictions(_VALID_ANSWERS)}) JOIN scoring_requests ON id = request_id"""
