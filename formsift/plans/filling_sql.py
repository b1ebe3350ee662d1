"""DuckDB reference queries for the individual missing-value strategies."""

from formsift.plans.shared_sql import (
    PEER_KEYS,
    VALID_SALARY,
    SELECTED_COLUMNS,
    all_answered,
    expand_template,
    missing,
    mode,
    peer_modes,
)

_KEYS = expand_template("@", PEER_KEYS)
_LANGUAGE_IS_MISSING = missing("languageworkedwith")
_VOTES = f"""(
    SELECT {_KEYS}, languageworkedwith AS answer, count(*) AS n FROM survey_responses
    WHERE {all_answered([*PEER_KEYS, "languageworkedwith"])} GROUP BY ALL)"""

DROP_MISSING_CRITICAL = f"""
SELECT {expand_template("@", SELECTED_COLUMNS)} FROM survey_responses
WHERE {all_answered(["country", "devtype", "employment"])}"""

FILL_SALARY_MEAN = f"""
SELECT respondent, convertedsalary AS raw_salary, coalesce(x, avg(x) OVER ()) AS salary,
       x IS NULL AS was_filled
FROM (SELECT *, {VALID_SALARY} AS x FROM survey_responses)"""

_FILL_UNKNOWN_COLUMNS = ["educationtypes", "undergradmajor", "gender"]
FILL_CONSTANTS = f"""
SELECT respondent,
       {expand_template(f"if({missing('@')}, 'Unknown', @) AS @", _FILL_UNKNOWN_COLUMNS)},
       if({missing("yearscoding")}, '0-2 years', yearscoding) AS yearscoding
FROM survey_responses"""

_MODE_FILL_TEMPLATE = f"if({missing('@')}, {mode('@', 'survey_responses')}, @) AS @"
FILL_MODES = f"""
SELECT respondent, {expand_template(_MODE_FILL_TEMPLATE, ["jobsatisfaction", "age", "employment", "country"])}
FROM survey_responses"""

PEER_LANGUAGE_LOOKUP = f"""
SELECT {_KEYS}, min(answer) FILTER (n = most) AS inferred_language, max(n) AS n_votes,
       CAST(sum(n) AS BIGINT) AS n_donors, count(*) FILTER (n = most) > 1 AS tied
FROM (SELECT *, max(n) OVER (PARTITION BY {_KEYS}) AS most FROM {_VOTES}) GROUP BY ALL"""

FILL_LANGUAGE_FROM_PEERS = f"""
SELECT * FROM (
    SELECT respondent,
           if({_LANGUAGE_IS_MISSING}, coalesce(inferred, 'Unknown'), languageworkedwith)
               AS languageworkedwith,
           {_LANGUAGE_IS_MISSING} AS was_filled
    FROM survey_responses LEFT JOIN {peer_modes("survey_responses")} USING ({_KEYS}))
WHERE languageworkedwith <> 'Unknown'"""

_LEVELS = ["5", "4", "3", "2", "1"]
_LEVEL_JOINS = " ".join(
    f"""LEFT JOIN {peer_modes("survey_responses", PEER_KEYS[: int(k)])} p{k}
        ON {expand_template(f"r.@ = p{k}.@", PEER_KEYS[: int(k)], " AND ")}"""
    for k in _LEVELS
)
FILL_LANGUAGE_WITH_BACKOFF = f"""
SELECT respondent,
       if({_LANGUAGE_IS_MISSING}, coalesce({expand_template("p@.inferred", _LEVELS)}, overall), languageworkedwith)
           AS languageworkedwith,
       CASE WHEN NOT {_LANGUAGE_IS_MISSING} THEN NULL
            {expand_template("WHEN p@.inferred IS NOT NULL THEN @", _LEVELS, " ")}
            WHEN overall IS NOT NULL THEN 0 END AS fill_level
FROM (SELECT *, {mode("languageworkedwith", "survey_responses")} AS overall FROM survey_responses) r
{_LEVEL_JOINS}"""

FILL_SALARY_GROUP_MEDIAN = f"""
SELECT respondent, coalesce(x, narrow, wide, overall) AS salary,
       CASE WHEN x IS NOT NULL THEN 'own' WHEN narrow IS NOT NULL THEN 'country_experience'
            WHEN wide IS NOT NULL THEN 'country' WHEN overall IS NOT NULL THEN 'all'
       END AS filled_from
FROM (SELECT respondent, x, median(x) OVER () AS overall,
             if({all_answered(["country"])}, median(x) OVER (PARTITION BY country), NULL) AS wide,
             if({all_answered(["country", "yearscoding"])},
                median(x) OVER (PARTITION BY country, yearscoding), NULL) AS narrow
      FROM (SELECT *, {VALID_SALARY} AS x FROM survey_responses))"""

PEER_FILL_ACCURACY = f"""
WITH votes AS {_VOTES},
guesses AS (
    SELECT country, own.answer, own.n, first(other.answer ORDER BY rest DESC, other.answer)
                                           FILTER (rest > 0) AS guess
    FROM votes own JOIN votes other USING ({_KEYS}),
         LATERAL (SELECT other.n - CAST(other.answer = own.answer AS INT) AS rest)
    GROUP BY {_KEYS}, own.answer, own.n)
SELECT country, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(if(guess IS NULL, 0, n)) AS BIGINT) AS n_guessed,
       CAST(sum(if(guess = answer, n, 0)) AS BIGINT) AS n_right,
       n_right / nullif(n_guessed, 0) AS accuracy
FROM guesses GROUP BY country"""
