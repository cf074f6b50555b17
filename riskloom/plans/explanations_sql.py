"""DuckDB reference query for the background bins that local surrogate models sample from."""

from riskloom.plans.investor_models_sql import INVESTOR_ANSWERS
from riskloom.plans.scoring_sql import encode_answers

SURROGATE_BACKGROUND_BINS = f"""
WITH cells AS (FROM ({encode_answers(f"{INVESTOR_ANSWERS} WHERE data_split = 'train'")}) WHERE x IS NOT NULL),
features AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.25, 0.5, 0.75]))) AS cuts,
           min(x) AS lo, max(x) AS hi, count(*) AS n
    FROM cells GROUP BY feature)
SELECT feature, bin_no, min(IF(bin_no = 0, lo, cuts[bin_no])) AS bin_low,
       min(coalesce(cuts[bin_no + 1], hi)) AS bin_high, count(*) AS n_rows, count(*) / min(n) AS row_share,
       avg(x) AS bin_mean, stddev_pop(x) AS bin_std
FROM (SELECT *, len([cut FOR cut IN cuts IF cut < x])::INT AS bin_no FROM cells JOIN features USING (feature))
GROUP BY feature, bin_no"""
