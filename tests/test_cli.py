"""Test the command-line interface on synthetic files."""

import json

import pytest

from formsift.cli import JOBS, main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_run_writes_job_output_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    output_args = ["--output", f"{tmp_path}/out", "--save", f"{tmp_path}/rows"]
    main(["run", "one_hot_answers", awkward_dir, *output_args])
    assert "hot_slots" in capsys.readouterr().out
    for table in ("out/slots", "rows"):
        assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()


def test_run_rejects_output_option_for_read_only_job(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "missing_patterns", "data", "--output", "out"])
    assert "use --save" in capsys.readouterr().err


def test_raw_export_to_single_cleaned_csv_end_to_end(tmp_path, capsys):
    header = (
        "respondent,country,devtype,employment,languageworkedwith,convertedsalary\n"
    )
    (tmp_path / "raw.csv").write_text(f"{header}1,A,B,C,Go,10\n2,NA,B,C,Go,10\n")
    main(["overview", f"{tmp_path}/raw.csv"])
    assert "integer" in capsys.readouterr().out
    main(["clean", f"{tmp_path}/raw.csv", f"{tmp_path}/shards"])
    main(["gather", f"{tmp_path}/shards", f"{tmp_path}/all.csv"])
    assert (tmp_path / "all.csv").read_text() == f"{header}1,A,B,C,Go,10.0\n"


def test_clean_loads_rules_from_file(tmp_path, capsys):
    (tmp_path / "raw.csv").write_text("town,pet,rent\nA,cat,10\nA,,\n")
    rules = dict(
        wanted=["town", "pet", "rent"], critical=[], salary="rent", languages="pet"
    )
    (tmp_path / "rules.json").write_text(json.dumps(rules | {"peer_keys": ["town"]}))
    main(
        [
            "clean",
            f"{tmp_path}/raw.csv",
            f"{tmp_path}/out",
            "--rules",
            f"{tmp_path}/rules.json",
        ]
    )
    assert capsys.readouterr().out.count("|cat|10.0|") == 2


@pytest.mark.parametrize("command", [["overview"], ["run", "clean_survey"]])
def test_missing_input_exits_with_error_message(tmp_path, capsys, command):
    with pytest.raises(SystemExit, match="1"):
        main([*command, f"{tmp_path}/nowhere"])
    assert f"at {tmp_path}/nowhere" in capsys.readouterr().err
