"""CSV ingestion and export jobs."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from formsift.functions.numbers import (
    INFERRED_TYPES,
    parse_finite_number,
    parse_integer,
)
from formsift.functions.sql import named
from formsift.operators.cleaning import CleaningRules
from formsift.operators.columns import select_existing
from formsift.operators.profiling import describe
from formsift.plans.cleaning import clean_selected_columns
from formsift.questionnaire import (
    CRITICAL_COLUMNS,
    RESPONDENT,
    SALARY,
    SELECTED_COLUMNS,
)
from formsift.reporting import report, warn
from formsift.sources.csv_files import (
    check_replaceable,
    read_csv,
    restore_files,
    write_csv,
    write_single_csv,
)
from formsift.sources.csv_text import (
    STATUS_OK,
    audit_headers,
    validate_lines,
    parse_records_by_header,
)
from formsift.sources.storage import Files, resolve_output_folder
from formsift.sources.tables import (
    read_responses,
    read_table,
    create_small_df,
    write_table,
)

# Schema of the raw export, in file order.
EXPORT_TYPES = {
    "respondent": "bigint",
    "hobby": "string",
    "country": "string",
    "employment": "string",
    "undergradmajor": "string",
    "devtype": "string",
    "yearscoding": "string",
    "jobsatisfaction": "string",
    "educationtypes": "string",
    "weeklyhours": "int",
    "convertedsalary": "string",
    "languageworkedwith": "string",
    "gender": "string",
    "age": "string",
    "completionminutes": "double",
    "remarks": "string",
}
CLEANED_TYPES = dict.fromkeys(SELECTED_COLUMNS, "string") | {
    RESPONDENT: "bigint",
    SALARY: "double",
}

_OVERVIEW_COLUMNS = {
    "column_name": "string",
    "column_no": "int",
    "inferred_type": "string",
    "total_rows": "bigint",
    "non_null": "bigint",
    "mean": "double",
    "stddev": "double",
    "min_number": "double",
    "max_number": "double",
    "min_text": "string",
    "max_text": "string",
}


def profile_csv(
    spark: SparkSession, location: str, multi_line: bool = False
) -> DataFrame:
    """Profile any CSV input, returning one row per column with its type and statistics.

    Logs the row count, the inferred schema and five untruncated rows. Types and statistics are
    computed in a single pass. Raises FileNotFoundError if nothing exists at `location`.
    """
    raw = read_csv(spark, location, multi_line=multi_line)
    is_string = F.col("inferred_type") == "string"
    column_stats = (
        describe(raw, infer_types=True)
        .withColumns(
            {name: F.when(is_string, F.col(name)) for name in ("min_text", "max_text")}
        )
        .select(*_OVERVIEW_COLUMNS)
        .collect()
    )
    types = {row.column_name: INFERRED_TYPES[row.inferred_type] for row in column_stats}
    typed = raw.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in types.items()}
    )
    report("Loaded %d rows from %s", column_stats[0].total_rows, location)
    report("Inferred schema:\n%s", typed.schema.treeString())
    _report_first_rows(typed)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _OVERVIEW_COLUMNS.items())
    return create_small_df(spark, column_stats, schema)


def clean_csv(
    spark: SparkSession,
    source: str,
    target: str,
    rules: CleaningRules | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Clean a raw CSV export into a folder of CSV part files, and return the rows as read back.

    The report is written to `_report.json` in that folder. The selected columns are first staged
    as Parquet, so that the CSV is parsed once and later passes read only the columns they need.
    """
    check_replaceable(spark, target)
    rules = rules or CleaningRules()
    raw = select_existing(read_csv(spark, source, multi_line=multi_line), rules.wanted)
    if rules.key in raw.columns:
        raw = raw.withColumn(rules.key, parse_integer(rules.key))
    parsed = write_table(raw, resolve_output_folder(spark, "parsed-csv"))
    if rules.key in parsed.columns and not multi_line:
        if n_null_keys := parsed.filter(named(rules.key).isNull()).count():
            warn(
                "%d records have no readable id. Do quoted fields span lines?",
                n_null_keys,
            )
    return clean_selected_columns(
        parsed, partial(write_csv, folder=target), f"{target}/_report.json", rules
    )


def merge_csv_shards(
    spark: SparkSession, folder: str, file: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge a folder's *.csv shards, unchanged, into one file with one header, and read it back.

    By default the schema is inferred from the file. If `types` is given, those columns are
    selected and cast to those types instead, and values that fail to cast become null.
    """
    write_single_csv(read_csv(spark, f"{folder}/*.csv"), file)
    inferred = read_csv(spark, file, infer_types=True)
    report("Exported %s, which loads as %s", file, inferred.schema.simpleString())
    _report_first_rows(inferred)
    # Re-read as strings so that schema inference can't coerce a value like '007' to a number.
    return _cast_columns(read_csv(spark, file), types) if types else inferred


def _cast_columns(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    def cast_column(name: str, ddl: str) -> Column:
        data_type = DataType.fromDDL(ddl)
        if isinstance(data_type, IntegralType):
            return parse_integer(name, ddl)
        is_float = isinstance(data_type, FloatType | DoubleType)
        return (parse_finite_number(text, name) if is_float else named(name)).try_cast(
            ddl
        )

    return text.select(
        *[cast_column(name, ddl).alias(name) for name, ddl in types.items()]
    )


def _report_first_rows(df: DataFrame) -> None:
    report("First rows:\n%s", "\n".join(str(row.asDict()) for row in df.take(5)))


def _restore_archive(lines: DataFrame, pattern: str, header: Iterable[str]) -> str:
    """Restore files from a table of archived lines into a new folder and return its path.

    If no file matches `pattern`, a header-only CSV is written so the archive reads as empty.
    """
    fs = Files(lines.sparkSession)
    folder = resolve_output_folder(lines.sparkSession, "restored-files")
    restore_files(lines, folder)
    if not fs.exists(f"{folder}/{pattern}"):
        fs.write_text(f"{folder}/piece=header.csv", ",".join(header) + "\n")
    return folder


def _restore_raw_export(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived raw export and return a glob matching its files regardless of name."""
    folder = _restore_archive(
        read_table(spark, data_dir, "raw_csv_lines"), "piece=*", EXPORT_TYPES
    )
    return f"{folder}/piece=*"


def survey_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and statistics of each column in the archived raw export."""
    return profile_csv(spark, _restore_raw_export(spark, data_dir))


def clean_survey_csv_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archived raw CSV export and write the result to the CSV folder `cleaned`."""
    target = f"{resolve_output_folder(spark, 'clean-csv', output_dir)}/cleaned"
    return clean_csv(spark, _restore_raw_export(spark, data_dir), target)


def export_cleaned_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archived shards of an earlier run into a single file, `cleaned.csv`."""
    shards = _restore_archive(
        read_table(spark, data_dir, "shard_csv_lines"), "*.csv", CLEANED_TYPES
    )
    file = f"{resolve_output_folder(spark, 'export', output_dir)}/cleaned.csv"
    return merge_csv_shards(spark, shards, file, CLEANED_TYPES)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all columns of the current wave to the CSV folder `responses` and read them back."""
    folder = resolve_output_folder(spark, "csv-export", output_dir)
    return write_csv(read_responses(spark, data_dir), f"{folder}/responses")


def validate_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived raw export, returning each record's `status` and typed fields."""
    archive = read_table(spark, data_dir, "raw_csv_lines")
    lines = archive.filter("line_no > 1 AND trim(line_text) != ''")
    return validate_lines(lines, EXPORT_TYPES, required=[RESPONDENT])


def load_csv_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw export with its declared schema and quarantine malformed lines.

    A single pass writes typed records to `lines/kind=records` and malformed lines, with their raw
    text and the reason in `status`, to `lines/kind=quarantine`. Both partitions record each row's
    source file and line, and both are overwritten, so reruns are idempotent. Returns one row per
    line.
    """
    is_valid = F.col("status") == STATUS_OK
    classified = validate_export_lines(spark, data_dir).withColumns(
        {
            "kind": F.when(is_valid, "records").otherwise("quarantine"),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    path = f"{resolve_output_folder(spark, 'checked-load', output_dir)}/lines"
    return write_table(classified, path, ["kind"]).select(
        "line_id", "status", *EXPORT_TYPES
    )


def load_uploads_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each uploaded file using its own header and write the selected columns to `records`."""
    uploads = read_table(spark, data_dir, "upload_files")
    records = parse_records_by_header(uploads, "file_id", "csv_text", SELECTED_COLUMNS)
    typed = records.withColumn(RESPONDENT, parse_integer(RESPONDENT))
    return write_table(
        typed, f"{resolve_output_folder(spark, 'uploads', output_dir)}/records"
    )


def upload_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which selected columns each uploaded file is missing and whether it can be cleaned."""
    checks = {"has_key": [RESPONDENT], "has_critical": CRITICAL_COLUMNS}
    uploads = read_table(spark, data_dir, "upload_files")
    return audit_headers(uploads, "file_id", "csv_text", SELECTED_COLUMNS, checks)


JOBS = (
    survey_overview,
    clean_survey_csv_to_csv,
    export_cleaned_shards,
    csv_round_trip,
    load_csv_with_quarantine,
    load_uploads_by_header,
    upload_header_audit,
)
