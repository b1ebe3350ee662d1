"""DuckDB reference queries for the salary jobs."""

from formsift.plans.shared_sql import VALID_SALARY, all_answered

_SALARIES = f"""(
    SELECT respondent, country, {VALID_SALARY} AS salary FROM survey_responses
    WHERE salary IS NOT NULL)"""

SALARY_ZSCORES = f"""
SELECT respondent, salary,
       coalesce(abs(salary - avg(salary) OVER ()) / nullif(stddev_samp(salary) OVER (), 0), 0)
           AS zscore,
       zscore > 3 AS is_outlier
FROM {_SALARIES}"""

SALARY_OUTLIERS_BY_COUNTRY = f"""
WITH salaries AS (FROM {_SALARIES} WHERE {all_answered(["country"])}),
quartiles AS (
    SELECT country, list(salary ORDER BY salary)[CAST(ceil(count(*) / 4) AS BIGINT)] AS q1,
           list(salary ORDER BY salary)[CAST(ceil(count(*) * 3 / 4) AS BIGINT)] AS q3
    FROM salaries GROUP BY country)
SELECT country, count(*) AS n_rows, q1, q3, count(*) FILTER (low) AS n_low,
       count(*) FILTER (high) AS n_high, avg(salary) AS mean_all,
       avg(salary) FILTER (NOT low AND NOT high) AS mean_kept
FROM (SELECT *, salary < q1 - 1.5 * (q3 - q1) AS low, salary > q3 + 1.5 * (q3 - q1) AS high
      FROM salaries JOIN quartiles USING (country))
GROUP BY ALL"""

SALARY_SIGMA_CLIPPING = f"""
WITH RECURSIVE remaining(round_no, salary) AS (
    SELECT 1, salary FROM {_SALARIES}
    UNION ALL
    SELECT round_no + 1, salary
    FROM (SELECT *, abs(salary - avg(salary) OVER ()) / nullif(stddev_samp(salary) OVER (), 0) AS z
          FROM remaining WHERE round_no <= 100)
    QUALIFY max(z) OVER () > 3 AND z <= 3)
SELECT round_no, count(*) AS n_rows, avg(salary) AS mean, stddev_samp(salary) AS stddev,
       coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_no), 0) AS n_removed
FROM remaining GROUP BY round_no QUALIFY row_number() OVER (ORDER BY round_no) <= 100"""

REPAIR_SALARY_UNITS = f"""
SELECT *, CASE WHEN stated_salary > 25 * country_median THEN 50
               WHEN stated_salary > 6 * country_median THEN 12 ELSE 1 END AS factor,
       stated_salary / factor AS salary
FROM (SELECT respondent, home AS country, salary AS stated_salary,
             if(home IS NULL, NULL, median(salary) OVER (PARTITION BY home)) AS country_median
      FROM (SELECT *, if({all_answered(["country"])}, country, NULL) AS home FROM {_SALARIES}))"""
