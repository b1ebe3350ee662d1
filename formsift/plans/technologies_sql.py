"""DuckDB SQL reference queries for the technology jobs."""

from formsift.plans.shared_sql import (
    TECHNOLOGY_FAMILIES,
    PROFILES,
    expand_template,
    items,
)

_FAMILY_TEMPLATE = f"""
    SELECT '@' AS tech_family, {items("devtype")} AS roles, {items("@workedwith")} AS used,
           {items("@wantednext")} AS wanted
    FROM survey_responses"""
_ELIGIBLE_ROWS_CTE = f"""
    counted AS MATERIALIZED (
        SELECT *, [t FOR t IN wanted IF NOT list_contains(used, t)] AS novel
        FROM ({expand_template(_FAMILY_TEMPLATE, TECHNOLOGY_FAMILIES, " UNION ALL ")}) WHERE len(used) > 0 AND len(wanted) > 0)"""
_TRANSITIONS_CTE = """
    moves AS (
        SELECT tech_family, from_tech, to_tech, count(*) AS n_rows
        FROM counted, unnest(used) u(from_tech), unnest(novel) n(to_tech) GROUP BY ALL)"""
_USAGE_CTES = f"""
    users AS MATERIALIZED (SELECT row_number() OVER () AS row_no, techs FROM {PROFILES}
                           WHERE len(techs) > 0),
    uses AS (SELECT row_no, unnest(techs) AS tech FROM users)"""

TECHNOLOGY_TRANSITION_MAP = f"""
WITH {_ELIGIBLE_ROWS_CTE}, {_TRANSITIONS_CTE}
SELECT moves.*, n_rows / n_using AS share, n_rows / n_using / (n_new / n_counted) AS lift
FROM moves
JOIN (SELECT tech_family, from_tech, count(*) AS n_using FROM counted, unnest(used) u(from_tech)
      GROUP BY ALL) USING (tech_family, from_tech)
JOIN (SELECT tech_family, to_tech, count(*) AS n_new FROM counted, unnest(novel) n(to_tech)
      GROUP BY ALL) USING (tech_family, to_tech)
JOIN (SELECT tech_family, count(*) AS n_counted FROM counted GROUP BY ALL) USING (tech_family)"""

TECHNOLOGY_RETENTION = f"""
WITH {_ELIGIBLE_ROWS_CTE}
SELECT tech_family, technology, count(*) FILTER (uses AND wants) AS n_staying,
       count(*) FILTER (NOT wants) AS n_leaving, count(*) FILTER (NOT uses) AS n_arriving,
       n_staying / nullif(n_staying + n_leaving, 0) AS retention,
       (n_arriving - n_leaving) / nullif(n_staying + n_leaving, 0) AS net_growth
FROM (SELECT *, list_contains(used, technology) AS uses, list_contains(wanted, technology) AS wants
      FROM (SELECT *, unnest(used || novel) AS technology FROM counted))
GROUP BY tech_family, technology"""

NEXT_TECHNOLOGIES_BY_ROLE = f"""
WITH {_ELIGIBLE_ROWS_CTE},
holders AS (
    SELECT *, count(*) OVER (PARTITION BY role_name, tech_family) AS n_holders
    FROM (SELECT *, unnest(roles) AS role_name FROM counted))
SELECT role_name, tech_family,
       CAST(row_number() OVER (PARTITION BY role_name, tech_family
                               ORDER BY count(*) DESC, technology) AS INT) AS place,
       technology, count(*) AS n_rows, count(*) / n_holders AS share
FROM (SELECT *, unnest(novel) AS technology FROM holders)
GROUP BY role_name, tech_family, technology, n_holders QUALIFY place <= 3"""

TECHNOLOGY_FLOW_RANK = f"""
WITH RECURSIVE {_ELIGIBLE_ROWS_CTE}, {_TRANSITIONS_CTE},
nodes AS (
    SELECT *, count(*) OVER (PARTITION BY tech_family) AS size
    FROM (SELECT tech_family, from_tech AS tech FROM moves
          UNION SELECT tech_family, to_tech FROM moves)),
steps AS MATERIALIZED (
    SELECT a.tech_family, a.tech AS technology, b.tech AS target, 0.15 / a.size + 0.85 * coalesce(
               coalesce(n_rows, 0) / sum(n_rows) OVER (PARTITION BY a.tech_family, a.tech),
               1 / a.size) AS chance
    FROM nodes a JOIN nodes b ON a.tech_family = b.tech_family
    LEFT JOIN moves m ON m.tech_family = a.tech_family AND from_tech = a.tech AND to_tech = b.tech),
walk(step, tech_family, technology, score) AS (
    SELECT 0, tech_family, tech, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, tech_family, target, sum(score * chance)
    FROM walk JOIN steps USING (tech_family, technology) WHERE step < 200 GROUP BY ALL)
SELECT tech_family, technology, score FROM walk WHERE step = 200"""

TECHNOLOGY_COOCCURRENCE = f"""
WITH {_USAGE_CTES}, sized AS (SELECT *, count(*) OVER (PARTITION BY tech) AS n FROM uses)
SELECT a.tech AS tech_a, b.tech AS tech_b, count(*) AS n_rows,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM users) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.row_no = b.row_no AND a.tech < b.tech
GROUP BY a.tech, b.tech, a.n, b.n"""

FREQUENT_TECHNOLOGY_STACKS = f"""
WITH RECURSIVE {_USAGE_CTES},
held(row_no, stack) AS (
    SELECT row_no, [tech] FROM uses
    UNION ALL
    SELECT row_no, longer
    FROM (SELECT row_no, list_append(stack, tech) AS longer FROM held JOIN uses USING (row_no)
          WHERE len(stack) < 5 AND tech > stack[-1])
    QUALIFY 50 * count(*) OVER (PARTITION BY longer) >= (SELECT count(*) FROM users))
SELECT array_to_string(stack, ';') AS tech_stack, CAST(len(stack) AS INT) AS n_technologies,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM users) AS support
FROM held WHERE len(stack) >= 3 GROUP BY stack"""

LANGUAGE_ADOPTION_RULES = f"""
WITH {_ELIGIBLE_ROWS_CTE},
people AS (FROM counted WHERE tech_family = 'language'),
lacking AS (
    SELECT used, next_language, list_contains(wanted, next_language) AS wants
    FROM people JOIN (SELECT DISTINCT unnest(novel) AS next_language FROM people)
        ON NOT list_contains(used, next_language)),
rates AS (SELECT next_language, avg(CAST(wants AS INT)) AS rate FROM lacking GROUP BY ALL)
SELECT used_a, used_b, next_language, count(*) AS n_candidates, count(*) FILTER (wants) AS n_rows,
       n_rows / n_candidates AS confidence, confidence / rate AS lift
FROM (SELECT *, unnest(used) AS used_b FROM (SELECT *, unnest(used) AS used_a FROM lacking))
JOIN rates USING (next_language) WHERE used_a < used_b
GROUP BY used_a, used_b, next_language, rate
HAVING 200 * n_rows >= (SELECT count(*) FROM people) AND 5 * n_rows >= n_candidates"""

TECHNOLOGY_ROLE_INFORMATION = f"""
WITH used AS MATERIALIZED (FROM {PROFILES} WHERE len(roles) > 0 AND len(techs) > 0),
cells AS (
    SELECT role_name, technology, list_contains(roles, role_name) AS x,
           list_contains(techs, technology) AS y, count(*) AS n
    FROM used, (SELECT DISTINCT unnest(roles) AS role_name FROM used),
         (SELECT DISTINCT unnest(techs) AS technology FROM used)
    GROUP BY ALL),
information AS (
    SELECT role_name, technology,
           sum(n / total * log2(n * total / (n_x * n_y))) AS information_bits,
           coalesce(max(n) FILTER (x AND y), 0) AS n_both
    FROM (SELECT *, sum(n) OVER (PARTITION BY role_name, technology) AS total,
                 sum(n) OVER (PARTITION BY role_name, technology, x) AS n_x,
                 sum(n) OVER (PARTITION BY role_name, technology, y) AS n_y
          FROM cells)
    GROUP BY ALL)
SELECT role_name,
       CAST(row_number() OVER (PARTITION BY role_name
                               ORDER BY round(information_bits, 12) DESC, technology) AS INT)
           AS place,
       technology, information_bits, n_both
FROM information QUALIFY place <= 10"""
