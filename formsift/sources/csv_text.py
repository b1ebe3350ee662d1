"""Parse CSV text stored in a table column, with one line or one whole file per row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.numbers import parse_finite_number, parse_integer
from formsift.functions.sql import constant, prevent_filter_pushdown, named, quoted
from formsift.sources.csv_files import DIALECT

STATUS_OK = "ok"

# All quantifiers are possessive, so fields of any length are matched without backtracking.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^",]*+)'
_FIELD_AND_COMMA = f"({_QUOTED}|[^,]*+),"
_RECORD_BODY = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))++'
_RECORD = rf"(?<![^\n])(?! *+\r?(?:\n|\z)){_RECORD_BODY}"


def validate_lines(
    lines_df: DataFrame, field_types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse `line_text` against a declared schema, adding `status` and the typed fields.

    `field_types` maps field names to types (string, int, bigint or double) in file order. The
    status is the first match among 'bad_quotes', 'field_count', 'bad_value' and 'ok'. A value is
    invalid if it can't be cast to its type, or is required but empty. All parsed fields are null
    unless the status is 'ok'.
    """
    line = F.col("line_text")
    syntax_status = (
        F.when(
            line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(field_types) - 1}}}+\z"),
            STATUS_OK,
        )
        .when(line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), "field_count")
        .otherwise("bad_quotes")
    )
    string_schema = ", ".join(f"{quoted(name)} string" for name in field_types)
    parsed_df = lines_df.select(
        "*",
        syntax_status.alias("status"),
        F.inline(F.array(F.from_csv(line, string_schema, DIALECT))),
    )

    typed_values, is_invalid = {}, F.lit(False)
    for name, data_type in field_types.items():
        typed_values[name] = _cast_field(parsed_df, name, data_type)
        if name in required:
            is_invalid |= typed_values[name].isNull()
        elif data_type != "string":
            is_invalid |= typed_values[name].isNull() & named(name).isNotNull()
    is_ok = F.col("status") == STATUS_OK
    status = F.when(is_ok & is_invalid, "bad_value").otherwise(F.col("status"))
    validated_df = parsed_df.withColumn("status", status)
    return validated_df.withColumns(
        {name: F.when(is_ok, value) for name, value in typed_values.items()}
    )


def _cast_field(df: DataFrame, name: str, data_type: str) -> Column:
    if data_type == "string":
        return named(name)
    if data_type == "double":
        return parse_finite_number(df, name)
    if data_type in ("int", "bigint"):
        return parse_integer(name, data_type)
    raise ValueError(f"Field {name} has the unsupported type {data_type}")


def _strip_bom(text_column: str) -> Column:
    column_sql = quoted(text_column)
    return F.expr(
        f"IF(startswith({column_sql}, '\\uFEFF'), substring({column_sql}, 2), {column_sql})"
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"')"
    return f"IF(startswith({field}, '\"'), {unquoted_sql}, {field})"


def _with_header(files_df: DataFrame, text_column: str) -> DataFrame:
    """Strip any byte-order mark and add a `header` array of the first record's fields, if any."""
    header = F.col("header")
    return (
        files_df.withColumn(text_column, _strip_bom(text_column))
        .withColumn("header", F.regexp_extract(named(text_column), _RECORD, 0))
        .withColumn(
            "header",
            F.when(header != "", _split_raw_fields(header)).otherwise(F.array()),
        )
        .withColumn(
            "header", F.expr(f"transform(header, field -> {_unquote_sql('field')})")
        )
    )


def audit_headers(
    files_df: DataFrame,
    key: str,
    text_column: str,
    expected_columns: Sequence[str],
    checks: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compare each file's header with the expected column names, using exact matching.

    Each entry in `checks` adds a boolean column that is true if all its columns are present.
    """
    expected_array = constant(list(expected_columns), "array<string>")
    unexpected_columns = F.filter(
        "header", lambda name: ~F.array_contains(expected_array, name)
    )

    def find_missing(columns: Sequence[str]) -> Column:
        return F.array_except(constant(list(columns), "array<string>"), "header")

    return _with_header(files_df, text_column).select(
        key,
        F.size("header").alias("n_columns"),
        F.size(unexpected_columns).alias("n_unwanted"),
        F.array_join(find_missing(expected_columns), ",").alias("absent_columns"),
        *[
            (F.size(find_missing(columns)) == 0).alias(flag)
            for flag, columns in checks.items()
        ],
    )


def parse_records_by_header(
    files_df: DataFrame, key: str, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per CSV record with the key, `record_no` and requested columns as strings.

    Each file is parsed using its own header, so reordered, missing and extra columns are allowed,
    and a malformed file can't affect others. Quoted fields may span lines; blank lines are skipped.
    """
    field_indices = F.transform(
        constant(list(columns), "array<string>"),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    records = F.regexp_extract_all(named(text_column), F.lit(_RECORD), 0)
    return (
        _with_header(files_df, text_column)
        .select(
            key, text_column, prevent_filter_pushdown(field_indices).alias("places")
        )
        .select(key, "places", F.posexplode(records).alias("record_no", "record"))
        .filter("record_no > 0")
        .withColumn("fields", _split_raw_fields(F.col("record")))
        .selectExpr(
            quoted(key),
            "record_no",
            *[
                f"get(fields, places[{i}]) AS {quoted(name)}"
                for i, name in enumerate(columns)
            ],
        )
        .withColumns(
            {
                name: F.expr(f"nullif({_unquote_sql(quoted(name))}, '')")
                for name in columns
            }
        )
    )
