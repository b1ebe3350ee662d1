"""DuckDB reference queries for the profiling and audit jobs."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    MULTI_VALUE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    SELECTED_COLUMNS,
    all_answered,
    cells,
    choices,
    expand_template,
    items,
    missing,
    is_nonresponse,
    number,
    split_distinct,
)

_N_MISSING = expand_template(f"CAST({missing('@')} AS INT)", ANSWER_COLUMNS, " + ")

_COLUMN_STATS_TEMPLATE = f"""
    SELECT '@' AS column_name, count(@) AS non_null, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_number, max(x) AS max_number, min(t) AS min_text, max(t) AS max_text
    FROM (SELECT @, {number("CAST(@ AS VARCHAR)")} AS x,
                 if(typeof(@) = 'VARCHAR', CAST(@ AS VARCHAR), NULL) AS t
          FROM survey_responses)"""
DESCRIBE_COLUMNS = expand_template(
    _COLUMN_STATS_TEMPLATE, TEXT_COLUMNS + NUMERIC_COLUMNS, " UNION ALL "
)

_ANSWERED_COUNT_TEMPLATE = f"""
    SELECT '@' AS column_name, count(*) FILTER (NOT {missing("CAST(@ AS VARCHAR)")}) AS n_answered,
           coalesce(100 * n_answered / nullif(count(*), 0), 0) AS answered_pct
    FROM survey_responses"""
SCHEMA_DICTIONARY_REPORT = f"""
WITH layout AS (
    SELECT column_name, CAST(row_number() OVER () AS INT) AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE survey_responses))
SELECT column_name,
       CASE WHEN column_no IS NULL THEN 'absent'
            WHEN q.column_name IS NULL THEN 'undocumented' ELSE 'documented' END AS status,
       column_no, data_type, question_text, n_answered, answered_pct
FROM layout
JOIN ({expand_template(_ANSWERED_COUNT_TEMPLATE, TEXT_COLUMNS + NUMERIC_COLUMNS, " UNION ALL ")}) USING (column_name)
FULL JOIN survey_questions q USING (column_name)"""

ANSWER_FREQUENCIES = f"""
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, answer) AS INT)
           AS place,
       answer, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM {cells("survey_responses", TEXT_COLUMNS)} WHERE NOT {missing("answer")}
GROUP BY column_name, answer QUALIFY place <= 10"""

DUPLICATE_AUDIT = f"""
SELECT count(*) AS total_rows, count(DISTINCT respondent) AS distinct_respondents,
       (SELECT count(*)
        FROM (SELECT 1 FROM survey_responses GROUP BY respondent HAVING count(*) > 1))
           AS repeated_respondents,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {expand_template("@", SELECTED_COLUMNS)} FROM survey_responses))
           AS surplus_rows
FROM survey_responses"""

DUPLICATE_RESPONDENTS = f"""
SELECT respondent, count(*) AS n_rows, count(DISTINCT [{expand_template("@", ANSWER_COLUMNS)}]) AS n_versions,
       concat_ws(',', {expand_template("if(count(DISTINCT [@]) > 1, '@', NULL)", ANSWER_COLUMNS)})
           AS differing_columns
FROM survey_responses GROUP BY respondent HAVING count(*) > 1"""

DEDUPLICATE_RESPONSES = f"""
SELECT {expand_template("@", SELECTED_COLUMNS)} FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY respondent
                           ORDER BY {_N_MISSING}, {expand_template("@ NULLS FIRST", ANSWER_COLUMNS)}) = 1"""

RESUBMITTED_ANSWERS = f"""
SELECT respondent, min(respondent) OVER same AS first_respondent,
       count(*) OVER same AS n_respondents
FROM (SELECT DISTINCT {expand_template("@", SELECTED_COLUMNS)} FROM survey_responses WHERE 11 - ({_N_MISSING}) >= 8)
WINDOW same AS (PARTITION BY {expand_template("@", ANSWER_COLUMNS)}) QUALIFY n_respondents > 1"""

_MISSING_COUNT_TEMPLATE = f"""
    SELECT '@' AS column_name, count(*) FILTER ({is_nonresponse("CAST(@ AS VARCHAR)")}) AS missing_count,
           coalesce(100 * missing_count / nullif(count(*), 0), 0) AS missing_pct,
           (SELECT coalesce(string_agg(coalesce(left(v, 15), 'None'), ', '
                                       ORDER BY n DESC, v NULLS FIRST), 'None')
            FROM (SELECT CAST(@ AS VARCHAR) AS v, count(*) AS n FROM survey_responses
                  WHERE {is_nonresponse("v")} GROUP BY v ORDER BY n DESC, v NULLS FIRST LIMIT 3)
           ) AS sample_values
    FROM survey_responses"""
MISSING_VALUE_PROFILE = expand_template(
    _MISSING_COUNT_TEMPLATE, SELECTED_COLUMNS, " UNION ALL "
)

MISSING_TOKEN_CENSUS = f"""
SELECT column_name, coalesce(lower(trim(answer, ' ')), '<null>') AS token, count(*) AS n_rows,
       count(DISTINCT [answer]) AS n_spellings, bool_and({missing("answer")}) AS seen_by_cleaning
FROM {cells("survey_responses", TEXT_COLUMNS)} WHERE {is_nonresponse("answer")} GROUP BY ALL"""

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {expand_template(f"if({missing('@')}, '@', NULL)", ANSWER_COLUMNS)}) AS missing_columns,
       {_N_MISSING} AS n_missing, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM survey_responses) AS share,
       NOT ({all_answered(ANSWER_COLUMNS[:3])}) AS dropped
FROM survey_responses GROUP BY ALL"""

UNLISTED_ANSWERS = f"""
SELECT column_name, piece AS answer, count(*) AS n_rows, min(respondent) AS first_respondent
FROM (SELECT column_name, respondent,
             unnest(if(column_name IN {MULTI_VALUE_COLUMNS}, {split_distinct("answer")}, [trim(answer, ' ')]))
                 AS piece
      FROM {cells("survey_responses", TEXT_COLUMNS, ", respondent")}
      WHERE column_name IN (SELECT column_name FROM answer_choices)) p
WHERE NOT {missing("piece")} AND NOT EXISTS (
    SELECT 1 FROM answer_choices c WHERE c.column_name = p.column_name AND c.choice = p.piece)
GROUP BY ALL"""

_QUESTIONS = [
    *"hobby opensource country student employment formaleducation undergradmajor".split(),
    *"companysize devtype yearscoding jobsatisfaction educationtypes weeklyhours".split(),
    "convertedsalary",
    *MULTI_VALUE_COLUMNS[2:],
    "gender",
    "age",
]
_ANSWERED_FLAGS = (
    f"[{expand_template('NOT ' + missing('CAST(@ AS VARCHAR)'), _QUESTIONS)}]"
)

FORM_BREAK_OFFS = f"""
WITH questions AS (
    SELECT column_name, list_position({_QUESTIONS}, column_name) AS question_no,
           question_no = len({_QUESTIONS}) AS is_last
    FROM unnest({_QUESTIONS}) q(column_name)),
visits AS (
    SELECT questions.*, given[question_no] AS answers, true IN given[question_no:] AS goes_on,
           NOT goes_on AND (question_no = 1 OR given[question_no - 1]) AS stops
    FROM questions LEFT JOIN (SELECT {_ANSWERED_FLAGS} AS given FROM survey_responses) ON true)
SELECT column_name, question_no, count(*) FILTER (goes_on OR stops) AS n_reached,
       count(*) FILTER (goes_on AND NOT answers) AS n_skipped,
       count(*) FILTER (stops AND NOT is_last) AS n_stopped,
       count(*) FILTER (stops AND is_last) AS n_unclear,
       if(is_last, NULL, coalesce(n_stopped / nullif(n_reached, 0), 0)) AS stop_rate
FROM visits GROUP BY column_name, question_no, is_last"""

_ALL_SELECTED_TEMPLATE = f"len({items('@')}) = greatest(len({choices('@')}), 5)"
CARELESS_RESPONSES = f"""
WITH timed AS (
    SELECT respondent, weeklyhours, CAST(len([x FOR x IN {_ANSWERED_FLAGS} IF x]) AS INT) AS n_answered,
           if(isfinite(completionminutes) AND completionminutes > 0, completionminutes, NULL)
               AS minutes,
           {expand_template(_ALL_SELECTED_TEMPLATE, MULTI_VALUE_COLUMNS, " OR ")} AS ticks_all
    FROM survey_responses)
SELECT respondent, n_answered, minutes, usual_minutes,
       concat_ws(',', if(minutes * 3 < usual_minutes, 'too_fast', NULL),
                 if(ticks_all, 'ticks_everything', NULL),
                 if(weeklyhours < 0 OR weeklyhours > 120, 'impossible_hours', NULL)) AS flags
FROM (SELECT *, quantile_disc(minutes, 0.5) OVER alike / 2
                - quantile_disc(-minutes, 0.5) OVER alike / 2 AS usual_minutes
      FROM timed WINDOW alike AS (PARTITION BY n_answered))
WHERE flags <> ''"""
