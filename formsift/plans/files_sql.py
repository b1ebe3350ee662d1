"""DuckDB reference queries for the CSV jobs. Uploads are tested against Python's csv module."""

from formsift.plans.shared_sql import (
    ANSWER_COLUMNS,
    TEXT_COLUMNS,
    cleaning_ctes,
    expand_template,
    integer,
    number,
)

_EXPORT_COLUMNS = (
    "respondent hobby country employment undergradmajor devtype yearscoding jobsatisfaction "
    "educationtypes weeklyhours convertedsalary languageworkedwith gender age completionminutes "
    "remarks"
).split()
_SHARD_COLUMNS = (
    "country devtype employment yearscoding age respondent gender jobsatisfaction undergradmajor "
    "educationtypes languageworkedwith convertedsalary"
).split()


def _parse_records_sql(table: str, columns: list[str]) -> str:
    """Build a subquery that parses CSV lines. An unclosed quote extends to the end of the line."""
    field_pattern = ',("(?:[^"]|"")*"?|[^,]*)'
    quoted_content = """regexp_extract(f, '^"((?:[^"]|"")*)', 1)"""
    fields = ", ".join(
        f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(columns, 1)
    )
    return f"""(
        SELECT line_id, file_name, line_text, len(fields) AS n_fields, {fields}
        FROM (SELECT *, [if(f[1] = '"', replace({quoted_content}, '""', '"'), f)
                         FOR f IN regexp_extract_all(',' || line_text, '{field_pattern}', 1)
                        ] AS fields
              FROM {table} WHERE line_no > 1 AND trim(line_text, ' ') <> ''))"""


_RAW_RECORDS = _parse_records_sql("raw_csv_lines", _EXPORT_COLUMNS)

_COLUMN_OVERVIEW_TEMPLATE = f"""
    SELECT '@' AS column_name, list_position({_EXPORT_COLUMNS}, '@') AS column_no,
           CASE WHEN count(@) = 0 THEN 'string'
                WHEN count({integer("@")}) = count(@) THEN 'integer'
                WHEN count(try_cast(@ AS DOUBLE)) = count(@) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) AS total_rows, count(@) AS non_null, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_number, max(x) AS max_number,
           if(inferred_type = 'string', min(@), NULL) AS min_text,
           if(inferred_type = 'string', max(@), NULL) AS max_text
    FROM (SELECT @, {number("@")} AS x FROM records)"""
SURVEY_OVERVIEW = f"""
WITH records AS MATERIALIZED {_RAW_RECORDS} {expand_template(_COLUMN_OVERVIEW_TEMPLATE, _EXPORT_COLUMNS, " UNION ALL ")}"""

CLEAN_SURVEY_CSV_TO_CSV = f"""
WITH records AS (SELECT * REPLACE ({integer("respondent")} AS respondent) FROM {_RAW_RECORDS}),
{cleaning_ctes("records")}
SELECT * FROM cleaned"""

EXPORT_CLEANED_SHARDS = f"""
SELECT {integer("respondent")} AS respondent, {expand_template("@", ANSWER_COLUMNS[:-1])},
       {number("convertedsalary")} AS convertedsalary
FROM {_parse_records_sql("shard_csv_lines", _SHARD_COLUMNS)} WHERE ends_with(file_name, '.csv')"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", TEXT_COLUMNS)}) FROM survey_responses"""

LOAD_CSV_WITH_QUARANTINE = f"""
WITH assessed AS (
    SELECT * REPLACE ({integer("respondent")} AS respondent,
                      {integer("weeklyhours", "INT")} AS weeklyhours,
                      {number("completionminutes")} AS completionminutes),
           CASE WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*')
                    THEN 'bad_quotes'
                WHEN n_fields <> 16 THEN 'field_count'
                WHEN {integer("respondent")} IS NULL
                     OR (weeklyhours IS NOT NULL AND {integer("weeklyhours", "INT")} IS NULL)
                     OR (completionminutes IS NOT NULL AND {number("completionminutes")} IS NULL)
                    THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM {_RAW_RECORDS})
SELECT line_id, status, {expand_template("if(status = 'ok', @, NULL) AS @", _EXPORT_COLUMNS)} FROM assessed"""
