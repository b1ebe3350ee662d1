"""DuckDB reference queries for the cleaning jobs."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    SINGLE_CHOICE_COLUMNS,
    VALID_SALARY,
    cleaning_ctes,
    compared,
    expand_template,
    missing,
    with_column_fills,
    with_peer_fill,
)

CLEAN_SURVEY = f"WITH {cleaning_ctes()} SELECT * FROM cleaned"

_PRIOR_WAVE = """(
    SELECT * REPLACE (CAST(convertedsalary AS VARCHAR) AS convertedsalary),
           'x' AS jobsatisfaction, 'x' AS educationtypes
    FROM survey_prior_wave)"""
CLEAN_PRIOR_WAVE = f"""
WITH {cleaning_ctes(_PRIOR_WAVE)} SELECT * EXCLUDE (jobsatisfaction, educationtypes) FROM cleaned"""

IMPUTE_SURVEY = f"""
WITH {cleaning_ctes()},
marked AS (
    SELECT *, concat_ws(',', {expand_template(f"if({missing('@')}, '@', NULL)", ANSWER_COLUMNS[3:-1])},
                        if({VALID_SALARY} IS NULL, 'convertedsalary', NULL)) AS filled_columns
    FROM critical)
SELECT * FROM {with_peer_fill(with_column_fills("marked"))} WHERE languageworkedwith <> 'Unknown'"""

STAGED_CLEANING_RETENTION = f"""
WITH {cleaning_ctes()},
stages(stage_no, stage, rows_kept) AS (
    SELECT 0, 'raw', count(*) FROM raw UNION ALL
    SELECT 1, 'critical', count(*) FROM critical UNION ALL
    SELECT 2, 'imputed', count(*) FROM imputed UNION ALL
    SELECT 3, 'final', count(*) FROM cleaned)
SELECT *, coalesce(lag(rows_kept) OVER (ORDER BY stage_no) - rows_kept, 0) AS rows_dropped,
       coalesce(100 * rows_kept / nullif(max(rows_kept) OVER (), 0), 0) AS retention_pct
FROM stages"""

_MISSING_COUNT_TEMPLATE = f"""
    SELECT '@' AS column_name, (SELECT count(*) FROM raw WHERE {missing("@")}) AS raw_missing,
           count(*) AS final_rows, count(*) FILTER ({missing("CAST(@ AS VARCHAR)")}) AS remaining
    FROM imputed"""
CLEANING_VALIDATION_REPORT = f"""
WITH {cleaning_ctes()}
SELECT *, coalesce(100 * remaining / nullif(final_rows, 0), 0) AS remaining_pct,
       if(remaining = 0, 'CLEAN', remaining || ' missing') AS status,
       coalesce(100 * final_rows / (SELECT nullif(count(*), 0) FROM raw), 0) AS kept_pct
FROM ({expand_template(_MISSING_COUNT_TEMPLATE, ANSWER_COLUMNS, " UNION ALL ")})"""

_SALARY_STATS_TEMPLATE = """
    count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_salary,
    max(x) AS max_salary, count(*) FILTER (z > 3) AS outliers
    FROM (SELECT x, abs(x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS z
          FROM (SELECT convertedsalary AS x FROM @))"""
SALARY_OUTLIER_REPORT = f"""
WITH {cleaning_ctes()}
SELECT 'before' AS phase, {expand_template(_SALARY_STATS_TEMPLATE, ["imputed"])}
UNION ALL SELECT 'after', {expand_template(_SALARY_STATS_TEMPLATE, ["cleaned"])}"""

TOP_LANGUAGE_SETS = f"""
WITH {cleaning_ctes()}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, languageworkedwith) AS INT) AS place,
       languageworkedwith, count(*) AS n_rows
FROM imputed GROUP BY languageworkedwith QUALIFY place <= 10"""

_STAGE_COUNTRY_TEMPLATE = (
    f"SELECT if({missing('country')}, NULL, country) AS country, '@' AS stage FROM @"
)
_STAGES = ["raw", "critical", "imputed", "cleaned"]
RETENTION_BY_COUNTRY = f"""
WITH {cleaning_ctes()}
SELECT country, n_raw AS raw_rows, n_raw - n_critical AS dropped_critical,
       n_critical - n_imputed AS dropped_language, n_imputed - n_cleaned AS dropped_outlier,
       n_cleaned AS final_rows, 100 * n_cleaned / n_raw AS retention_pct
FROM (SELECT country, {expand_template("count(*) FILTER (stage = '@') AS n_@", _STAGES)}
      FROM ({expand_template(_STAGE_COUNTRY_TEMPLATE, _STAGES, " UNION ALL ")}) GROUP BY country)"""

CLEANING_DISTRIBUTION_SHIFT = f"""
WITH {cleaning_ctes()}
SELECT *, clean_share / nullif(raw_share, 0) AS share_ratio
FROM {compared("raw", "cleaned", SINGLE_CHOICE_COLUMNS, "raw", "clean")}"""
