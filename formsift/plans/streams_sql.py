"""DuckDB reference queries for the streaming jobs' output after the whole feed is processed."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    LATEST_SUBMISSIONS,
    SUBMISSIONS,
    IS_SALARY_INLIER,
    VALID_SALARY,
    all_answered,
    cells,
    cleaning_ctes,
    expand_template,
    items,
    missing,
    is_nonresponse,
    with_column_fills,
    with_peer_fill,
)

STREAM_LAND_SUBMISSIONS = f"""
SELECT submission_id, respondent, sent AS submitted_at, received AS received_at,
       CAST(received AS DATE) AS received_day, epoch_us(received - sent) / 1e6 AS delay_seconds,
       coalesce(delay_seconds > 3600, false) AS is_late
FROM (SELECT submission_id, respondent, make_timestamp(epoch_us(submitted_at)) AS sent,
             make_timestamp(epoch_us(received_at)) AS received
      FROM {SUBMISSIONS})"""

STREAM_CLEAN_SUBMISSIONS = f"""
WITH {cleaning_ctes()}
SELECT submission_id, outcome, respondent, {expand_template("if(outcome = 'kept', @, NULL) AS @", ANSWER_COLUMNS)}
FROM (SELECT *, CASE WHEN NOT ({all_answered(ANSWER_COLUMNS[:3])}) THEN 'missing_critical'
                     WHEN languageworkedwith = 'Unknown' THEN 'no_language'
                     WHEN {IS_SALARY_INLIER} THEN 'kept' ELSE 'outlier' END AS outcome
      FROM {with_peer_fill(with_column_fills(SUBMISSIONS))})"""

STREAM_UPSERT_LATEST = f"""
SELECT respondent, submission_id, make_timestamp(epoch_us(submitted_at)) AS submitted_at,
       n_submissions, {expand_template("@", ANSWER_COLUMNS)}
FROM {LATEST_SUBMISSIONS}"""

STREAM_DAILY_MISSING_PROFILE = f"""
WITH dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(coalesce(submitted_at, received_at))) AS DATE)
                  AS survey_day
    FROM {SUBMISSIONS})
SELECT survey_day, column_name, count(*) AS n_submissions,
       count(*) FILTER ({is_nonresponse("answer")}) AS missing_count,
       100 * missing_count / n_submissions AS missing_pct
FROM {cells("dated", ANSWER_COLUMNS, ", survey_day")} GROUP BY survey_day, column_name"""

STREAM_SALARY_STATISTICS = f"""
SELECT home AS country, count(*) AS n_salaries, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_salary, max(x) AS max_salary, avg(x) + 3 * stddev_samp(x) AS upper_limit
FROM (SELECT if({missing("country")}, NULL, country) AS home, {VALID_SALARY} AS x
      FROM {SUBMISSIONS})
WHERE x IS NOT NULL GROUP BY home"""

STREAM_LANGUAGE_TRANSITIONS = f"""
SELECT from_language, to_language, count(*) AS n_respondents
FROM (SELECT {items("languageworkedwith")} AS used, {items("languagewantednext")} AS wanted
      FROM {LATEST_SUBMISSIONS}), unnest(used) u(from_language), unnest(wanted) w(to_language)
WHERE NOT list_contains(used, to_language) GROUP BY ALL"""
