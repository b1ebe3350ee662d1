"""DuckDB reference queries for the background and role analysis jobs."""

from formsift.plans.shared_sql import (
    BACKGROUND_COLUMNS,
    SINGLE_CHOICE_COLUMNS,
    TWO_PROPORTION_Z_TEST,
    VALID_SALARY,
    cleaning_ctes,
    expand_template,
    items,
    listed,
)


def _cross_join_roles(table: str, columns) -> str:
    """Build a subquery that cross joins eligible rows with the distinct roles found in them.

    A row is eligible if it has at least one role and a listed answer in each of `columns`.
    """
    return f"""(
        WITH used AS (
            FROM (SELECT {expand_template(f"{listed('@')} AS @", columns)}, {items("devtype")} AS roles,
                         convertedsalary FROM {table})
            WHERE {expand_template("@ IS NOT NULL", columns, " AND ")} AND len(roles) > 0)
        SELECT *, list_contains(roles, role_name) AS holds
        FROM (SELECT *, unnest((SELECT list_distinct(flatten(list(roles))) FROM used)) AS role_name
              FROM used))"""


MAJOR_ROLE_CROSSTAB = f"""
SELECT undergradmajor, role_name, a AS n_rows, a / n AS share_of_major,
       a / sum(a) OVER role AS share_of_role, a / n / (sum(a) OVER role / sum(n) OVER role) AS lift
FROM (SELECT undergradmajor, role_name, count(*) FILTER (holds) AS a, count(*) AS n
      FROM {_cross_join_roles("survey_responses", ["undergradmajor"])} GROUP BY ALL)
WINDOW role AS (PARTITION BY role_name)"""

_ASSOCIATION_TEMPLATE = """
    SELECT '{column}' AS column_name, role_name, CAST(sum(n) AS BIGINT) AS n_rows,
           if(count(*) > 1 AND max(p) < 1,
              sum((a - n * p) ** 2 / (n * p) + (n - a - n * (1 - p)) ** 2 / (n * (1 - p))),
              NULL) AS chi_square,
           CAST(count(*) - 1 AS INT) AS dof, sqrt(chi_square / n_rows) AS cramers_v
    FROM (SELECT *, sum(a) OVER role / sum(n) OVER role AS p
          FROM (SELECT {column}, role_name, count(*) FILTER (holds) AS a, count(*) AS n
                FROM {rows} GROUP BY ALL)
          WINDOW role AS (PARTITION BY role_name))
    GROUP BY role_name"""
BACKGROUND_ROLE_ASSOCIATION = " UNION ALL ".join(
    _ASSOCIATION_TEMPLATE.format(
        column=column, rows=_cross_join_roles("survey_responses", [column])
    )
    for column in ("undergradmajor", "formaleducation")
)

TRAINING_ROLE_CORRELATION = f"""
WITH used AS (
    FROM (SELECT {items("educationtypes")} AS kinds, {items("devtype")} AS roles
          FROM survey_responses)
    WHERE len(kinds) > 0 AND len(roles) > 0)
SELECT education_type, role_name, count(*) FILTER (x AND y) AS n_both,
       count(*) FILTER (x AND NOT y) AS n_education_only,
       count(*) FILTER (y AND NOT x) AS n_role_only,
       count(*) FILTER (NOT x AND NOT y) AS n_neither,
       if(bool_and(x) OR bool_and(y), NULL, corr(CAST(x AS INT), CAST(y AS INT))) AS phi
FROM (SELECT *, list_contains(kinds, education_type) AS x, list_contains(roles, role_name) AS y
      FROM used, (SELECT DISTINCT unnest(kinds) AS education_type FROM used),
           (SELECT DISTINCT unnest(roles) AS role_name FROM used))
GROUP BY education_type, role_name"""

MAJOR_ROLE_ADJUSTED_ODDS = f"""
WITH used AS {_cross_join_roles("survey_responses", ["undergradmajor", "country", "yearscoding"])},
strata AS (
    SELECT major, role_name, country, yearscoding, count(*) AS n,
           count(*) FILTER (undergradmajor = major AND holds) AS a,
           count(*) FILTER (undergradmajor = major AND NOT holds) AS b,
           count(*) FILTER (undergradmajor <> major AND holds) AS c,
           count(*) FILTER (undergradmajor <> major AND NOT holds) AS d
    FROM used, (SELECT DISTINCT undergradmajor AS major FROM used) GROUP BY ALL)
SELECT major AS undergradmajor, role_name, CAST(sum(a) AS BIGINT) AS n_rows,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds
FROM strata GROUP BY major, role_name HAVING sum(a) > 0"""

ROLE_BACKGROUND_DIVERSITY = f"""
WITH {cleaning_ctes()}
SELECT role_name, count(*) AS n_rows, CAST(count(DISTINCT undergradmajor) AS INT) AS n_majors,
       first(undergradmajor ORDER BY n DESC, undergradmajor) AS top_major,
       max(n) / count(*) AS top_share, entropy(undergradmajor) AS entropy_bits
FROM (SELECT *, count(*) OVER (PARTITION BY role_name, undergradmajor) AS n
      FROM {_cross_join_roles("cleaned", ["undergradmajor"])} WHERE holds)
GROUP BY role_name"""

_QUESTIONS = BACKGROUND_COLUMNS + SINGLE_CHOICE_COLUMNS
_LISTED_ANSWER_TEMPLATE = (
    f"SELECT row_no, '@' AS question, {listed('@')} AS answer FROM numbered"
)
ANSWER_ASSOCIATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM survey_responses),
answers AS (FROM ({expand_template(_LISTED_ANSWER_TEMPLATE, _QUESTIONS, " UNION ALL ")}) WHERE answer IS NOT NULL),
observed AS (
    SELECT x.question AS column_a, y.question AS column_b, x.answer AS a, y.answer AS b,
           count(*) AS o
    FROM answers x JOIN answers y ON x.row_no = y.row_no AND x.question < y.question GROUP BY ALL),
lefts AS (SELECT column_a, column_b, a, sum(o) AS n_a FROM observed GROUP BY ALL),
rights AS (SELECT column_a, column_b, b, sum(o) AS n_b FROM observed GROUP BY ALL),
totals AS (SELECT column_a, column_b, sum(o) AS n FROM observed GROUP BY ALL),
tests AS (
    SELECT column_a, column_b, n, least(count(DISTINCT a), count(DISTINCT b)) AS k,
           sum((coalesce(o, 0) - n_a * n_b / n) ** 2 / (n_a * n_b / n)) AS statistic
    FROM totals JOIN lefts USING (column_a, column_b) JOIN rights USING (column_a, column_b)
    LEFT JOIN observed USING (column_a, column_b, a, b) GROUP BY column_a, column_b, n)
SELECT column_a, column_b, CAST(coalesce(n, 0) AS BIGINT) AS n_rows,
       if(k > 1, statistic, NULL) AS chi_square, sqrt(chi_square / (n * (k - 1))) AS cramers_v
FROM (FROM unnest({_QUESTIONS}) x(column_a)
      JOIN unnest({_QUESTIONS}) y(column_b) ON column_a < column_b)
LEFT JOIN tests USING (column_a, column_b)"""

SALARY_BY_ROLE_AND_EXPERIENCE = f"""
WITH {cleaning_ctes()}
SELECT role_name, yearscoding, count(*) AS n_rows, avg(convertedsalary) AS mean_salary,
       stddev_samp(convertedsalary) AS stddev_salary, median(convertedsalary) AS median_salary
FROM {_cross_join_roles("cleaned", ["yearscoding"])} WHERE holds GROUP BY ALL"""

_MISSING_SALARY_TEMPLATE = f"""
    SELECT '@' AS column_name, {listed("@")} AS answer, {VALID_SALARY} IS NULL AS lacks
    FROM survey_responses"""
SALARY_NONRESPONSE_BIAS = f"""
WITH counts AS (
    SELECT column_name, answer, count(*) AS n, count(*) FILTER (lacks) AS x,
           sum(n) OVER (PARTITION BY column_name) - n AS m,
           sum(x) OVER (PARTITION BY column_name) - x AS y
    FROM ({expand_template(_MISSING_SALARY_TEMPLATE, _QUESTIONS, " UNION ALL ")})
    WHERE answer IS NOT NULL GROUP BY column_name, answer)
SELECT column_name, answer, n AS n_rows, x AS n_without_salary, x / n AS rate,
       y / nullif(m, 0) AS other_rate, {TWO_PROPORTION_Z_TEST} AS zscore
FROM counts"""
