"""DuckDB reference queries for the expected output of the survey exploration jobs."""

from riskloom.plans.inputs_sql import histogram_sql, number, unpivot_sql, trimmed
from riskloom.vocabulary import ANSWERS, CATEGORICAL_ANSWERS, NUMERIC_ANSWERS

_NUMERIC_VALUES = unpivot_sql("survey_responses", NUMERIC_ANSWERS, number("{}"))

SURVEY_MISSING_REPORT = f"""
WITH gaps AS (
    SELECT column_name, count(*) - count(x) AS n_null, count(*) FILTER ({trimmed("x")} = '') AS n_blank,
           count(*) FILTER (column_name IN {NUMERIC_ANSWERS} AND {trimmed("x")} != '' AND {number("x")} IS NULL)
               AS n_unreadable,
           n_null + n_blank + n_unreadable AS n_missing
    FROM ({unpivot_sql("survey_responses", ANSWERS)}) GROUP BY column_name)
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank,
       n_missing = (SELECT count(*) FROM survey_responses) AS all_missing
FROM gaps"""

SURVEY_DUPLICATE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{comparison}' AS comparison, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
           n_rows - n_distinct AS n_duplicates, count(*) FILTER (n > 1) AS n_repeated,
           coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM survey_responses GROUP BY {", ".join(map(normalize, ANSWERS))})"""
    for comparison, normalize in (
        ("exact", str),
        ("trimmed", trimmed),
        ("lowercased", lambda x: f"lower({trimmed(x)})"),
    )
)

SURVEY_VALUE_COUNTS = f"""
SELECT column_name, x AS answer, count(*) AS n_responses,
       count(*) / (SELECT count(*) FROM survey_responses) AS response_share
FROM ({unpivot_sql("survey_responses", CATEGORICAL_ANSWERS)}) GROUP BY column_name, x"""

SURVEY_CROSSTABS = """
WITH counts AS (
    SELECT column_name, answer, objective, count(*) AS n
    FROM survey_responses UNPIVOT (answer FOR column_name IN (gender, avenue))
    WHERE objective IS NOT NULL GROUP BY ALL)
SELECT column_name, answer, objective, coalesce(n, 0) AS n_responses
FROM (SELECT DISTINCT column_name, answer FROM counts)
     JOIN (SELECT DISTINCT column_name, objective FROM counts) USING (column_name)
     LEFT JOIN counts USING (column_name, answer, objective)"""

SURVEY_CROSSTAB_CELLS = f"""
SELECT *, n_value * n_outcome / n_table AS expected,
       (n - expected) / nullif(sqrt(expected * (1 - n_value / n_table) * (1 - n_outcome / n_table)), 0) AS residual
FROM (SELECT column_name, value, objective AS outcome, count(*) AS n,
             (sum(count(*)) OVER (PARTITION BY column_name, value))::BIGINT AS n_value,
             (sum(count(*)) OVER (PARTITION BY column_name, objective))::BIGINT AS n_outcome,
             (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS n_table
      FROM survey_responses
           UNPIVOT (value FOR column_name IN ({", ".join(name for name in CATEGORICAL_ANSWERS if name != "objective")}))
      WHERE objective IS NOT NULL GROUP BY column_name, value, objective)"""

SURVEY_ASSOCIATIONS = f"""
WITH cells AS ({SURVEY_CROSSTAB_CELLS}),
grid AS (
    SELECT *, n_value * n_outcome / n_table AS e
    FROM (SELECT DISTINCT column_name, value, n_value, n_table FROM cells)
         JOIN (SELECT DISTINCT column_name, outcome, n_outcome FROM cells) USING (column_name)
         LEFT JOIN (SELECT column_name, value, outcome, n FROM cells) USING (column_name, value, outcome))
SELECT column_name, sum(n)::BIGINT AS n_rows, count(DISTINCT value) AS n_values, count(DISTINCT outcome) AS n_outcomes,
       count(n) AS n_filled_cells, sum((coalesce(n, 0) - e) ** 2 / e) AS chi_square,
       sum(n * log2(n / e)) / n_rows AS mutual_information, (n_values - 1) * (n_outcomes - 1) AS degrees_of_freedom,
       sqrt(chi_square / n_rows / nullif(least(n_values, n_outcomes) - 1, 0)) AS cramers_v
FROM grid GROUP BY column_name"""

SURVEY_NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM ({_NUMERIC_VALUES}) GROUP BY column_name"""

SURVEY_NUMERIC_CORRELATION = f"""
WITH cells AS (
    SELECT response_id, column_name, {number("text")} AS x
    FROM survey_responses UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(NUMERIC_ANSWERS)})))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells AS a JOIN cells AS b USING (response_id) GROUP BY ALL"""

SURVEY_HISTOGRAMS = histogram_sql(_NUMERIC_VALUES, "column_name", 25, "n_values")

SURVEY_AGE_DENSITY = f"""
WITH ages AS (
    SELECT list(x) AS xs, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS width
    FROM (SELECT {number("age")} AS x FROM survey_responses) WHERE x IS NOT NULL),
points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS age,
           list_avg([exp(-pow((age - x) / width, 2) / 2) FOR x IN xs]) / width / sqrt(2 * pi()) AS height
    FROM (SELECT *, unnest(range(200)) AS point_no FROM ages WHERE lo < hi))
SELECT point_no::INT AS point_no, age, IF(height < 1e-12, 0, height) AS density FROM points"""
