"""Helpers for writing small test datasets and comparing results."""

import math
import re
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_COLUMN_TYPES = {
    **dict.fromkeys(
        ["respondent", "submission_id", "line_id", "line_no", "file_id", "choice_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["submitted_at", "received_at"], pa.timestamp("us", "UTC")),
    "weeklyhours": pa.int32(),
    "choice_no": pa.int32(),
    "completionminutes": pa.float64(),
}


def _schema(columns: str, **overrides: pa.DataType) -> pa.Schema:
    return pa.schema(
        [
            (name, (_COLUMN_TYPES | overrides).get(name, pa.string()))
            for name in columns.split()
        ]
    )


SCHEMAS = {
    "survey_responses": _schema(
        "respondent hobby opensource country student employment formaleducation undergradmajor "
        "companysize devtype yearscoding jobsatisfaction educationtypes weeklyhours "
        "convertedsalary languageworkedwith languagewantednext databaseworkedwith "
        "databasewantednext platformworkedwith platformwantednext frameworkworkedwith "
        "frameworkwantednext gender age remarks completionminutes"
    ),
    "survey_prior_wave": _schema(
        "respondent age gender country employment homeoffice devtype undergradmajor yearscoding "
        "languageworkedwith convertedsalary hobby",
        convertedsalary=pa.float64(),
    ),
    "response_feed": _schema(
        "submission_id respondent submitted_at received_at country devtype employment yearscoding "
        "age gender jobsatisfaction undergradmajor educationtypes languageworkedwith "
        "convertedsalary languagewantednext databaseworkedwith platformworkedwith "
        "frameworkworkedwith"
    ),
    "raw_csv_lines": _schema("line_id file_name line_no line_text"),
    "shard_csv_lines": _schema("line_id file_name line_no line_text"),
    "upload_files": _schema("file_id file_name csv_text"),
    "survey_questions": _schema("column_name question_text"),
    "answer_choices": _schema("choice_id column_name choice_no choice"),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a data directory with three Parquet files per table. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            write_rows(folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a table in the data directory as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the data directory's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    actual = actual_df.toArrow()
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def is_gap(cell: str | None) -> bool:
    """Return whether an answer is missing, mirroring the cleaning step's check in plain Python."""
    return cell is None or cell.strip(" ").lower() in ("", "na")


def parse_salary(cell: str | None) -> float | None:
    """Parse a salary string in plain Python, returning None unless it is positive and finite."""
    is_number = cell and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell
    )
    return float(cell) if is_number and 0 < float(cell) < math.inf else None


def read_choices(data_dir: str) -> dict[str, set[str]]:
    """Return each question's answer choices, keyed by column name."""
    choices_by_column = defaultdict(set)
    for row in read_rows(data_dir, "answer_choices"):
        choices_by_column[row["column_name"]].add(row["choice"])
    return choices_by_column


def make_choice_rows(**choices: list[str]) -> list[dict]:
    """Build `answer_choices` rows from the choices given for each column."""
    numbered_choices = [
        (name, *entry)
        for name, options in choices.items()
        for entry in enumerate(options, 1)
    ]
    return [
        {
            "choice_id": choice_id,
            "column_name": name,
            "choice_no": choice_no,
            "choice": choice,
        }
        for choice_id, (name, choice_no, choice) in enumerate(numbered_choices)
    ]
