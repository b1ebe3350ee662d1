"""DuckDB reference query for the only ML job whose result is fully determined by its input."""

from formsift.plans.shared_sql import PROFILES

ROLE_BASELINE_CONFUSION = f"""
WITH people AS MATERIALIZED (
    FROM (SELECT respondent, list_distinct(flatten(list(roles))) AS roles,
                 list_distinct(flatten(list(techs))) AS techs
          FROM {PROFILES} GROUP BY respondent)
    WHERE len(roles) > 0 AND len(techs) > 0),
training AS (SELECT unnest(roles) AS role_name, techs FROM people WHERE respondent % 5 <> 0),
chances AS (
    SELECT role_name, tech, count(*) AS holders,
           (count(*) FILTER (list_contains(techs, tech)) + 1) / (count(*) + 2) AS chance
    FROM training, (SELECT DISTINCT unnest(techs) AS tech FROM training) GROUP BY ALL),
predictions AS (
    SELECT respondent, first(role_name ORDER BY round(score, 9) DESC, role_name) AS predicted_role
    FROM (SELECT respondent, role_name,
                 ln(holders) + sum(ln(if(list_contains(techs, tech), chance, 1 - chance))) AS score
          FROM people, chances WHERE respondent % 5 = 0 GROUP BY respondent, role_name, holders)
    GROUP BY respondent)
SELECT actual_role, predicted_role, count(*) AS n_respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY actual_role) AS share
FROM (SELECT unnest(roles) AS actual_role, predicted_role
      FROM people JOIN predictions USING (respondent))
GROUP BY actual_role, predicted_role"""
