"""DuckDB SQL reference queries for the cross-wave jobs."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    LATEST_SUBMISSIONS,
    SUBMISSIONS,
    TWO_PROPORTION_Z_TEST,
    SELECTED_COLUMNS,
    compared,
    expand_template,
    missing,
    is_nonresponse,
    number,
    split_distinct,
)

_PRIOR_WAVE_COLUMNS = [
    name
    for name in SELECTED_COLUMNS
    if name not in ("jobsatisfaction", "educationtypes")
]
_SHARED_COLUMNS = (
    "country employment yearscoding age gender undergradmajor hobby".split()
)

SELECT_EXISTING_COLUMNS = (
    f"SELECT {expand_template('@', _PRIOR_WAVE_COLUMNS)} FROM survey_prior_wave"
)

COMBINE_SURVEY_WAVES = f"""
SELECT 'current' AS wave, {expand_template("@", SELECTED_COLUMNS[:-1])}, {number("convertedsalary")} AS convertedsalary
FROM survey_responses
UNION ALL BY NAME
SELECT 'prior' AS wave, {expand_template("@", _PRIOR_WAVE_COLUMNS[:-1])},
       if(isfinite(convertedsalary), convertedsalary, NULL) AS convertedsalary
FROM survey_prior_wave"""

MERGE_FEED_INTO_SURVEY = f"""
SELECT {expand_template("@", SELECTED_COLUMNS)}, 'kept' AS origin FROM survey_responses
WHERE respondent NOT IN (SELECT respondent FROM response_feed)
UNION ALL
SELECT {expand_template("@", SELECTED_COLUMNS)},
       if(respondent IN (SELECT respondent FROM survey_responses), 'updated', 'inserted')
FROM {LATEST_SUBMISSIONS}"""

WAVE_DRIFT = f"""
SELECT *, sum(abs(prior_share - current_share)) OVER (PARTITION BY column_name) / 2
              AS column_distance
FROM {compared("survey_prior_wave", "survey_responses", _SHARED_COLUMNS, "prior", "current")}"""

_ITEMS_TEMPLATE = (
    f"""[piece FOR piece IN {split_distinct("@")} IF NOT {is_nonresponse("piece")}]"""
)
_WAVE_ITEMS_TEMPLATE = f"""
    SELECT '@' AS column_name, {_ITEMS_TEMPLATE} AS held, true AS is_current FROM survey_responses
    UNION ALL SELECT '@', {_ITEMS_TEMPLATE}, false FROM survey_prior_wave"""
WAVE_ITEM_TRENDS = f"""
WITH lists AS (
    FROM ({expand_template(_WAVE_ITEMS_TEMPLATE, ["devtype", "languageworkedwith"], " UNION ALL ")}) WHERE len(held) > 0),
bases AS (
    SELECT column_name, count(*) FILTER (is_current) AS n, count(*) FILTER (NOT is_current) AS m
    FROM lists GROUP BY ALL),
holders AS (
    SELECT column_name, item, count(*) FILTER (is_current) AS x,
           count(*) FILTER (NOT is_current) AS y
    FROM (SELECT *, unnest(held) AS item FROM lists) GROUP BY ALL)
SELECT column_name, item,
       EXISTS (FROM answer_choices c WHERE c.column_name = holders.column_name AND choice = item)
           AS is_listed,
       y AS prior_rows, x AS current_rows, y / nullif(m, 0) AS prior_share,
       x / nullif(n, 0) AS current_share, {TWO_PROPORTION_Z_TEST} AS zscore
FROM holders JOIN bases USING (column_name)"""

_REVISION_COUNT_TEMPLATE = f"""
    SELECT '@' AS column_name, count(DISTINCT respondent) AS n_revisers, count(*) AS n_revisions,
           count(*) FILTER (was_gap AND NOT is_gap) AS n_added,
           count(*) FILTER (is_gap AND NOT was_gap) AS n_withdrawn,
           count(*) FILTER (differs AND NOT was_gap AND NOT is_gap) AS n_changed
    FROM (SELECT later.respondent, {missing("earlier.@")} AS was_gap,
                 {missing("later.@")} AS is_gap, earlier.@ <> later.@ AS differs
          FROM numbered earlier JOIN numbered later
              ON later.respondent = earlier.respondent AND later.place = earlier.place + 1)"""
FEED_REVISIONS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY respondent
        ORDER BY submitted_at NULLS FIRST, received_at, submission_id) AS place
    FROM {SUBMISSIONS})
{expand_template(_REVISION_COUNT_TEMPLATE, ANSWER_COLUMNS, " UNION ALL ")}"""
