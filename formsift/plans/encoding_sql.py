"""DuckDB reference queries for the encoding jobs."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    MULTI_VALUE_COLUMNS,
    PROFILES,
    SINGLE_CHOICE_COLUMNS,
    SUBMISSIONS,
    category_codes,
    cells,
    cleaning_ctes,
    expand_template,
    items,
    listed,
    missing,
    split_distinct,
)

SPLIT_MULTI_VALUE_ANSWERS = f"""
SELECT DISTINCT * FROM (
    SELECT respondent, column_name, unnest({split_distinct("answer")}) AS item
    FROM {cells("survey_responses", MULTI_VALUE_COLUMNS, ", respondent")})
WHERE NOT {missing("item")}"""

_NORMALIZE_TEMPLATE = "lower(nfc_normalize(trim(@, ' ' || chr(9) || chr(160))))"
_STANDARDIZE_TEMPLATE = f"""(
    SELECT string_agg(choice, ';' ORDER BY choice_no) FROM winners
    WHERE column_name = '@' AND list_contains(
        [{expand_template(_NORMALIZE_TEMPLATE, ["p"])} FOR p IN if('@' IN {MULTI_VALUE_COLUMNS}, string_split(r.@, ';'), [r.@])],
        plain)
) AS @"""
STANDARDIZE_ANSWERS = f"""
WITH winners AS (
    SELECT *, {expand_template(_NORMALIZE_TEMPLATE, ["choice"])} AS plain FROM answer_choices
    QUALIFY row_number() OVER (PARTITION BY column_name, plain ORDER BY choice_no) = 1)
SELECT respondent, {expand_template(_STANDARDIZE_TEMPLATE, ANSWER_COLUMNS[:-1])} FROM survey_responses r"""

_SELECTED_ITEMS_TEMPLATE = f"""
    SELECT '@' AS column_name, {listed("country")} AS home, {items("@")} AS items
    FROM survey_responses"""
ITEM_POPULARITY = f"""
WITH scoped AS (
    SELECT column_name, items, unnest(['(all)', home]) AS scope_name
    FROM ({expand_template(_SELECTED_ITEMS_TEMPLATE, MULTI_VALUE_COLUMNS, " UNION ALL ")}) WHERE len(items) > 0),
based AS (SELECT *, count(*) OVER (PARTITION BY scope_name, column_name) AS base FROM scoped)
SELECT scope_name, column_name, item, count(*) AS n_rows, count(*) / base AS share,
       CAST(rank() OVER (PARTITION BY scope_name, column_name ORDER BY count(*) DESC) AS INT)
           AS place
FROM (SELECT *, unnest(items) AS item FROM based WHERE scope_name IS NOT NULL)
GROUP BY scope_name, column_name, item, base"""

CATEGORY_INDEX = f"FROM {category_codes('survey_responses', ANSWER_COLUMNS[:-1])}"

_CODE_LOOKUP_TEMPLATE = (
    "(SELECT code FROM codes WHERE column_name = '@' AND answer = @)"
)
_UNSEEN_CODE_TEMPLATE = "(SELECT count(*) FROM codes WHERE column_name = '@')"
ENCODE_NEW_SUBMISSIONS = f"""
WITH codes AS {category_codes("survey_responses", SINGLE_CHOICE_COLUMNS)}
SELECT submission_id,
       {expand_template(f"if({missing('@')}, NULL, coalesce({_CODE_LOOKUP_TEMPLATE}, {_UNSEEN_CODE_TEMPLATE})) AS @_code", SINGLE_CHOICE_COLUMNS)}
FROM {SUBMISSIONS}"""

_SLOT_LOOKUP_TEMPLATE = (
    "(SELECT slot FROM slots WHERE column_name = '@' AND choice = trim(@, ' '))"
)
ONE_HOT_ANSWERS = f"""
WITH slots AS (
    SELECT *, CAST(row_number() OVER (
        ORDER BY list_position({SINGLE_CHOICE_COLUMNS}, column_name), choice_no, choice) - 1 AS INT) AS slot
    FROM answer_choices WHERE column_name IN {SINGLE_CHOICE_COLUMNS})
SELECT respondent, (SELECT CAST(count(*) AS INT) FROM slots) AS n_slots,
       list_sort([s FOR s IN found IF s IS NOT NULL]) AS hot_slots
FROM (SELECT respondent, [{expand_template(_SLOT_LOOKUP_TEMPLATE, SINGLE_CHOICE_COLUMNS)}] AS found FROM survey_responses)"""

MULTI_HOT_TECHNOLOGIES = f"""
WITH uses AS (SELECT DISTINCT * FROM (SELECT respondent, unnest(techs) AS tech FROM {PROFILES})),
slots AS (
    SELECT tech, CAST(row_number() OVER (ORDER BY count(*) DESC, tech) - 1 AS INT) AS slot
    FROM uses GROUP BY tech)
SELECT respondent, (SELECT CAST(count(*) AS INT) FROM slots) AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM (SELECT DISTINCT respondent FROM survey_responses)
LEFT JOIN uses USING (respondent) LEFT JOIN slots USING (tech) GROUP BY respondent"""

_NOMINAL_COLUMNS = ["country", "employment", "gender", "undergradmajor"]
_ORDINAL_CODE_TEMPLATE = "(SELECT choice_no FROM answer_choices WHERE column_name = '@' AND choice = trim(@, ' '))"
TRANSFORM_CLEANED_SURVEY = f"""
WITH {cleaning_ctes()}, codes AS {category_codes("cleaned", _NOMINAL_COLUMNS)}
SELECT respondent, {expand_template(f"{_CODE_LOOKUP_TEMPLATE} AS @_code", _NOMINAL_COLUMNS)},
       {expand_template(f"{_ORDINAL_CODE_TEMPLATE} AS @_level", ["yearscoding", "age", "jobsatisfaction"])},
       CAST(len({items("devtype")}) AS INT) AS n_roles,
       CAST(len({items("educationtypes")}) AS INT) AS n_educationtypes,
       CAST(len({items("languageworkedwith")}) AS INT) AS n_languages,
       coalesce((convertedsalary - low) / nullif(high - low, 0), 0) AS salary_scaled
FROM (SELECT *, min(convertedsalary) OVER () AS low, max(convertedsalary) OVER () AS high
      FROM cleaned)"""
