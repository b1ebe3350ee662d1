"""Test CSV reading and writing. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import random
import re

import pytest

from formsift.plans import files
from formsift.questionnaire import CRITICAL_COLUMNS, SELECTED_COLUMNS
from formsift.sources.csv_files import (
    read_csv,
    restore_files,
    write_csv,
    write_single_csv,
)
from formsift.sources.csv_text import validate_lines
from formsift.sources.tables import create_small_df
from tests.support import read_rows, collect_sorted_rows, write_tables

EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    'a "b", c',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "null",
    "#",
    "🙂",
]


def parse_csv(text: str) -> list[list[str]]:
    """Parse text with Python's csv reader and return the records, header first."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="").readlines()
    reader = csv.reader(lines)
    return [
        record for record in reader if lines[reader.line_num - 1].strip(" \r\n")
    ] or [[]]


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_loaded_uploads_match_python_csv_reader(spark, data_dir):
    expected = []
    for upload in read_rows(data_dir, "upload_files"):
        header, *records = parse_csv(upload["csv_text"])
        for record_no, record in enumerate(records, start=1):
            first_value_by_column = dict(reversed(list(zip(header, record))))
            key, *answers = (
                first_value_by_column.get(name) or None for name in SELECTED_COLUMNS
            )
            respondent = (
                int(key) if re.fullmatch(r" *[+-]?\d{1,18} *", key or "") else None
            )
            expected.append((upload["file_id"], record_no, respondent, *answers))
    assert collect_sorted_rows(files.load_uploads_by_header(spark, data_dir)) == sorted(
        expected
    )


def test_header_audit_matches_python_csv_reader(spark, data_dir):
    expected = []
    for upload in read_rows(data_dir, "upload_files"):
        header = parse_csv(upload["csv_text"])[0]
        n_extra = sum(name not in SELECTED_COLUMNS for name in header)
        missing_columns = ",".join(
            name for name in SELECTED_COLUMNS if name not in header
        )
        checks = ("respondent" in header, {*CRITICAL_COLUMNS} <= {*header})
        expected.append(
            (upload["file_id"], len(header), n_extra, missing_columns, *checks)
        )
    assert collect_sorted_rows(files.upload_header_audit(spark, data_dir)) == sorted(
        expected
    )


def test_malformed_or_large_upload_does_not_affect_other_uploads(spark, tmp_path):
    texts = [
        'country,age\n"open,1\nb,2',
        "country\nfine",
        'country\n"' + 'x""\n' * 200_000 + '"',
    ]
    uploads = [
        {"file_id": i, "file_name": "f", "csv_text": text}
        for i, text in enumerate(texts)
    ]
    loaded_df = files.load_uploads_by_header(
        spark, write_tables(tmp_path, upload_files=uploads)
    )
    assert collect_sorted_rows(
        loaded_df.filter("file_id > 0").selectExpr("length(country)")
    ) == [(4,), (600_000,)]


def test_validate_lines_assigns_first_matching_status(spark):
    statuses = {
        '1,"a ""b"", c",2.5': "ok",
        ' +1 ,"",': "ok",
        '1,"open,2': "bad_quotes",
        '1,a"b': "bad_quotes",
        "1,a": "field_count",
        "x,a,2,surplus": "field_count",
        ",a,2": "bad_value",
        "1,a,NaN": "bad_value",
    }
    lines_df = create_small_df(spark, [[line] for line in statuses], "line_text string")
    validated_df = validate_lines(
        lines_df, {"id": "int", "text": "string", "x": "double"}, required=["id"]
    )
    assert dict(validated_df.select("line_text", "status").collect()) == statuses
    assert collect_sorted_rows(
        validated_df.select("id", "text", "x").dropna("all")
    ) == [
        (1, None, None),
        (1, 'a "b", c', 2.5),
    ]


def test_load_with_quarantine_is_idempotent(spark, awkward_dir, tmp_path):
    first_load = collect_sorted_rows(
        files.load_csv_with_quarantine(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            files.load_csv_with_quarantine(spark, awkward_dir, str(tmp_path))
        )
        == first_load
    )
    reasons = {line_id: status for line_id, status, *_ in first_load if status != "ok"}
    expected_quarantine = [
        (
            line["file_name"],
            line["line_no"],
            line["line_text"],
            reasons[line["line_id"]],
        )
        for line in read_rows(awkward_dir, "raw_csv_lines")
        if line["line_id"] in reasons
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines/kind=quarantine")
    stored_df = quarantine_df.select("file_name", "line_no", "line_text", "status")
    assert collect_sorted_rows(stored_df) == sorted(expected_quarantine)
    assert spark.read.parquet(f"{tmp_path}/lines/kind=records").count() == len(
        first_load
    ) - len(reasons)


def test_write_csv_round_trips_edge_cases_and_overwrites_output(spark, tmp_path):
    df = create_small_df(
        spark, enumerate(EDGE_CASE_STRINGS), "id int, text string"
    ).repartition(3)
    write_csv(df.limit(2), str(tmp_path))
    assert collect_sorted_rows(write_csv(df, str(tmp_path))) == list(
        enumerate(EDGE_CASE_STRINGS)
    )


def test_write_csv_round_trips_random_text(spark, tmp_path):
    rng = random.Random(6)
    alphabet = 'a ,""\\\n\r\t#\'\0\x85\u2028\ufeff'
    rows = [
        (
            row_id,
            *["".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in "ab"],
        )
        for row_id in range(5000)
    ]
    df = create_small_df(spark, rows, "id int, a string, b string")
    assert collect_sorted_rows(write_csv(df, str(tmp_path))) == rows


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_single_csv_has_one_header_and_leaves_no_temp_files(spark, tmp_path):
    output_path = tmp_path / "all.csv"
    output_path.write_text("earlier output")
    df = create_small_df(
        spark, enumerate(EDGE_CASE_STRINGS), "id int, `a, b` string"
    ).repartition(12)
    write_single_csv(df, str(output_path))
    header, *records = parse_csv(output_path.read_bytes().decode())
    assert header == ["id", "a, b"]
    assert sorted(records) == [
        [str(i), text] for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["all.csv"]


def test_multiple_tasks_merge_part_files_into_single_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("formsift.sources.csv_files._BYTES_PER_COPY_TASK", 1000)
    write_single_csv(spark.range(0, 5000, 1, 9), str(tmp_path / "a [1]" / "all.csv"))
    assert (tmp_path / "a [1]" / "all.csv").read_text().split() == [
        "id",
        *map(str, range(5000)),
    ]


def test_java_only_number_formats_are_exported_as_null(spark, tmp_path):
    values = ["5d", "12f", "0x1p4", "NaN", "7\t", " 7 ", "2.5e1"]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,pay", *(f"{value},{value}" for value in values)])
    )
    types = {"id": "bigint", "pay": "double"}
    merged_df = files.merge_csv_shards(
        spark, str(tmp_path), str(tmp_path / "out" / "all.csv"), types
    )
    assert collect_sorted_rows(merged_df) == [
        *5 * [(None, None)],
        (None, 25.0),
        (7, 7.0),
    ]


def test_large_file_is_restored_in_chunks_with_headers(spark, tmp_path):
    lines = [
        ("a.csv", line_no, str(line_no) if line_no > 1 else "n")
        for line_no in range(1, 30)
    ]
    df = create_small_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    restore_files(df, f"{tmp_path}/files", lines_per_piece=10)
    assert len(list(tmp_path.glob("files/*.csv"))) == 3
    restored_df = read_csv(spark, f"{tmp_path}/files/*.csv", infer_types=True)
    assert collect_sorted_rows(restored_df) == [(line_no,) for line_no in range(2, 30)]


def test_mismatched_shard_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_profile_csv_infers_types_and_logs_untruncated_rows(spark, tmp_path, caplog):
    remark = "long " * 50 + "\nend"
    (tmp_path / "a.csv").write_text(
        f'id,pay,q1.a,unasked\n1,NaN,"{remark}",\n2,2.5,NA,\n'
    )
    profile_df = files.profile_csv(spark, str(tmp_path), multi_line=True)
    assert collect_sorted_rows(
        profile_df.select("column_no", "inferred_type", "non_null", "mean")
    ) == [
        (1, "integer", 2, 1.5),
        (2, "double", 2, 2.5),
        (3, "string", 2, None),
        (4, "string", 0, None),
    ]
    assert "Loaded 2 rows" in caplog.text
    assert repr(remark) in caplog.text


def test_missing_input_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        files.profile_csv(spark, f"{tmp_path}/nowhere.csv")


def test_clean_csv_accepts_mixed_case_headers(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "Respondent,Hobby,Country,DevType,Employment,LanguageWorkedWith,ConvertedSalary\n"
        "1,Yes,A,B,C,Go,10\n2,No,A,B,C,NA,NA\n3,No,NA,B,C,Go,90\n"
    )
    cleaned_df = files.clean_csv(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out")
    assert collect_sorted_rows(cleaned_df) == [
        (1, "A", "B", "C", "Go", 10.0),
        (2, "A", "B", "C", "Go", 10.0),
    ]
    assert (
        json.loads((tmp_path / "out" / "_report.json").read_text())["outcomes"]["kept"]
        == 2
    )


def test_warns_when_multiline_records_are_split(spark, tmp_path, caplog):
    header = "respondent,country,devtype,employment,languageworkedwith,convertedsalary,remarks"
    (tmp_path / "raw [1].csv").write_text(f'{header}\n1,A,B,C,Go,10,"two\nlines"\n')
    files.clean_csv(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out")
    assert "1 records have no readable id" in caplog.text


def test_empty_input_tables_produce_no_records(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert (
        collect_sorted_rows(files.survey_overview(spark, data_dir).select("total_rows"))
        == [(0,)] * 16
    )
    assert files.export_cleaned_shards(spark, data_dir).isEmpty()
