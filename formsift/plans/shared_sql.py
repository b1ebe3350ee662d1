"""DuckDB SQL fragments shared by the `_sql` modules.

Those modules hold reference queries for the jobs, using self-joins and unpartitioned windows where
that is clearest. They validate results on small datasets and never run on Spark.
To stay independent, they import nothing from the rest of the package.
"""

ANSWER_COLUMNS = (
    "country devtype employment yearscoding age gender jobsatisfaction undergradmajor "
    "educationtypes languageworkedwith convertedsalary"
).split()
SELECTED_COLUMNS = ["respondent", *ANSWER_COLUMNS]
PEER_KEYS = ANSWER_COLUMNS[:5]
SINGLE_CHOICE_COLUMNS = (
    "country employment yearscoding age gender jobsatisfaction undergradmajor".split()
)
BACKGROUND_COLUMNS = "hobby opensource student formaleducation companysize".split()
TECHNOLOGY_FAMILIES = "language database platform framework".split()
MULTI_VALUE_COLUMNS = [
    "devtype",
    "educationtypes",
    *[
        family + question
        for family in TECHNOLOGY_FAMILIES
        for question in ("workedwith", "wantednext")
    ],
]
TEXT_COLUMNS = [
    *SINGLE_CHOICE_COLUMNS,
    *BACKGROUND_COLUMNS,
    *MULTI_VALUE_COLUMNS,
    "convertedsalary",
    "remarks",
]
NUMERIC_COLUMNS = ["respondent", "weeklyhours", "completionminutes"]


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for '@' in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def missing(expr: str) -> str:
    """Return the missing-value predicate used for cleaning."""
    return f"coalesce(lower(trim({expr}, ' ')) IN ('', 'na'), true)"


def is_nonresponse(expr: str) -> str:
    """Return the broader missing-value predicate used for profiling."""
    tokens = "'', 'na', 'n/a', 'nan', 'null', '-', '--', 'none', 'unknown', 'rather not say', '0'"
    return f"coalesce(lower(trim({expr}, ' ')) IN ({tokens}), true)"


def all_answered(columns) -> str:
    """Return a predicate that is true when none of the columns has a missing value."""
    return expand_template(f"NOT {missing('@')}", columns, " AND ")


def number(expr: str) -> str:
    """Return SQL that parses text as a finite number, or null if invalid."""
    is_valid_format = f"regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"(CASE WHEN {is_valid_format} AND isfinite({value}) THEN {value} END)"


def integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses text as an integer, or null if invalid."""
    is_valid_format = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_valid_format} THEN try_cast({expr} AS {data_type}) END)"


VALID_SALARY = f"nullif(greatest({number('convertedsalary')}, 0), 0)"


def cells(table: str, columns, extra_columns: str = "") -> str:
    """Return SQL that unpivots columns to column_name and answer, followed by `extra_columns`."""
    select = f"SELECT '@' AS column_name, CAST(@ AS VARCHAR) AS answer {extra_columns} FROM {table}"
    return f"({expand_template(select, columns, ' UNION ALL ')})"


def choices(column: str) -> str:
    """Return SQL for the list of a question's valid choices."""
    return f"(SELECT coalesce(list(choice), []) FROM answer_choices WHERE column_name = '{column}')"


def listed(column: str) -> str:
    """Return SQL for the trimmed answer if it is a valid choice, otherwise null."""
    answer = f"trim({column}, ' ')"
    return f"(CASE WHEN list_contains({choices(column)}, {answer}) THEN {answer} END)"


def split_distinct(expr: str) -> str:
    """Return SQL that splits semicolon-delimited text into distinct trimmed values."""
    return f"list_distinct([trim(p, ' ') FOR p IN string_split(coalesce({expr}, ''), ';')])"


def items(column: str) -> str:
    """Return SQL for the distinct valid choices in a multi-value answer."""
    return f"list_intersect({split_distinct(column)}, {choices(column)})"


# One row per response, with its lists of roles and technologies.
PROFILES = f"""(
    SELECT respondent, roles, {expand_template("['@:' || t FOR t IN @_items]", TECHNOLOGY_FAMILIES, " || ")} AS techs
    FROM (SELECT respondent, {items("devtype")} AS roles,
                 {expand_template(items("@workedwith") + " AS @_items", TECHNOLOGY_FAMILIES)}
          FROM survey_responses))"""


def mode(column: str, table: str) -> str:
    """Return SQL for a column's mode, breaking ties by the smallest value."""
    return f"""(SELECT {column} FROM {table} WHERE {all_answered([column])}
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def peer_modes(table: str, keys=PEER_KEYS) -> str:
    """Return SQL for each peer group's keys and most frequent language answer, as `inferred`."""
    return f"""(
        SELECT {expand_template("@", keys)}, languageworkedwith AS inferred FROM {table}
        WHERE {all_answered([*keys, "languageworkedwith"])}
        GROUP BY {expand_template("@", keys)}, languageworkedwith
        QUALIFY row_number() OVER (PARTITION BY {expand_template("@", keys)}
                                   ORDER BY count(*) DESC, languageworkedwith) = 1)"""


def with_column_fills(table: str) -> str:
    """Return SQL for mean salary, constant and mode imputation, with statistics from `critical`."""
    fill_values = {
        "educationtypes": "'Unknown'",
        "undergradmajor": "'Unknown'",
        "gender": "'Unknown'",
        "yearscoding": "'0-2 years'",
        "jobsatisfaction": mode("jobsatisfaction", "critical"),
        "age": mode("age", "critical"),
    }
    text_exprs = ", ".join(
        f"if({missing(c)}, {fill}, {c}) AS {c}" for c, fill in fill_values.items()
    )
    salary = f"coalesce({VALID_SALARY}, (SELECT avg({VALID_SALARY}) FROM critical))"
    return (
        f"(SELECT * REPLACE ({text_exprs}, {salary} AS convertedsalary) FROM {table})"
    )


def with_peer_fill(table: str) -> str:
    """Return SQL that imputes missing languages with the peer group modes from `filled`."""
    is_missing = missing("languageworkedwith")
    languages = f"if({is_missing}, coalesce(inferred, 'Unknown'), languageworkedwith)"
    return f"""(SELECT t.* REPLACE ({languages} AS languageworkedwith)
                FROM {table} t LEFT JOIN {peer_modes("filled")} USING ({expand_template("@", PEER_KEYS)}))"""


IS_SALARY_INLIER = """(convertedsalary IS NOT NULL AND coalesce(
    abs(convertedsalary - (SELECT mean FROM spread)) / (SELECT sd FROM spread) <= 3, true))"""


def cleaning_ctes(source: str = "survey_responses") -> str:
    """Return the CTEs for the cleaning stages: raw, critical, filled, imputed and cleaned."""
    return f"""
    raw AS (SELECT {expand_template("@", SELECTED_COLUMNS)} FROM {source}),
    critical AS (SELECT * FROM raw WHERE {all_answered(ANSWER_COLUMNS[:3])}),
    filled AS {with_column_fills("critical")},
    imputed AS (SELECT * FROM {with_peer_fill("filled")} WHERE languageworkedwith <> 'Unknown'),
    spread AS (SELECT avg(convertedsalary) AS mean, nullif(stddev_samp(convertedsalary), 0) AS sd
               FROM imputed),
    cleaned AS (SELECT * FROM imputed WHERE {IS_SALARY_INLIER})"""


def compared(
    left: str, right: str, columns, left_prefix: str, right_prefix: str
) -> str:
    """Return SQL for each answer's count and share in two tables, with a column prefix per table."""
    total = "sum(@_rows) OVER (PARTITION BY column_name)"
    share = f"coalesce(@_rows / nullif({total}, 0), 0) AS @_share"
    return f"""(
        SELECT *, {expand_template(share, [left_prefix, right_prefix])}
        FROM (SELECT column_name, answer, count(*) FILTER (side = 1) AS {left_prefix}_rows,
                     count(*) FILTER (side = 2) AS {right_prefix}_rows
              FROM (FROM {cells(left, columns, ", 1 AS side")}
                    UNION ALL FROM {cells(right, columns, ", 2 AS side")})
              WHERE NOT {missing("answer")} GROUP BY ALL))"""


def category_codes(table: str, columns) -> str:
    """Return SQL for column_name, answer, n_rows and a zero-based code by descending frequency."""
    return f"""(
        SELECT column_name, answer, count(*) AS n_rows,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, answer) - 1
                   AS code
        FROM {cells(table, columns)} WHERE NOT {missing("answer")} GROUP BY column_name, answer)"""


# Pooled z-statistic for the difference between the proportions x / n and y / m.
TWO_PROPORTION_Z_TEST = """((x / nullif(n, 0) - y / nullif(m, 0)) / nullif(sqrt(
    (x + y) / (n + m) * (1 - (x + y) / (n + m)) * (1 / nullif(n, 0) + 1 / nullif(m, 0))), 0))"""

SUBMISSIONS = "(SELECT DISTINCT * FROM response_feed)"
LATEST_SUBMISSIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY respondent) AS n_submissions FROM {SUBMISSIONS}
    QUALIFY row_number() OVER (PARTITION BY respondent ORDER BY submitted_at DESC NULLS LAST,
                               received_at DESC, submission_id DESC) = 1)"""
