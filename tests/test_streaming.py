"""Streaming jobs produce the same tables regardless of batching, restarts and replays."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from formsift.form import Form
from formsift.plans import streams, streams_sql
from formsift.sources import versioned
from formsift.sources.storage import Files
from formsift.streaming import jobs
from formsift.streaming.feed import read_feed
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_choice_rows,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_rows,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a third of the edge-case feed and returns the data directory."""
    tables = awkward.generate_tables()
    feed = tables.pop("response_feed")
    data_dir = write_tables(tmp_path / "in", **tables)

    def write_feed_part(number: int) -> str:
        file = tmp_path / "in" / "response_feed.parquet" / f"delivery-{number}.parquet"
        write_rows(file, "response_feed", feed[number::3])
        return data_dir

    return write_feed_part


def delete_last_commit(folder) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(
        (folder / "progress" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def expected_table(spark, job, data_dir: str):
    sql = getattr(streams_sql, job.__name__.upper(), None)
    return run_sql(data_dir, sql) if sql else job(spark, data_dir).toArrow()


@pytest.mark.parametrize("job", streams.JOBS)
def test_restarts_and_batch_replay_are_idempotent(
    spark, tmp_path, deliver, monkeypatch, job
):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    run = partial(job, spark, output_dir=str(tmp_path / "out"))
    run(deliver(2))
    run(deliver(0))
    delete_last_commit(tmp_path / "out")
    data_dir = deliver(1)
    assert_same_rows(run(data_dir), expected_table(spark, job, data_dir))


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (streams.stream_clean_submissions, "quarantine"),
        (streams.stream_language_transitions, "moves"),
    ],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark_at_scale, tmp_path, deliver, monkeypatch, job, last_table
):
    run = partial(job, spark_at_scale, output_dir=str(tmp_path / "out"))
    run(deliver(0))
    deliver(1)
    data_dir = deliver(2)
    write_text = Files.write_text

    def fail_at_last_table(fs: Files, location: str, text: str) -> None:
        if f"/{last_table}/" in location:
            raise OSError("made-up failure")
        write_text(fs, location, text)

    with monkeypatch.context() as patch:
        patch.setattr(Files, "write_text", fail_at_last_table)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            run(data_dir)
    assert_same_rows(run(data_dir), expected_table(spark_at_scale, job, data_dir))


def test_late_batch_updates_state_only_for_affected_respondents(spark, tmp_path):
    def process_revisions(
        number: int, respondents: range, wanted_language: str
    ) -> jobs.RunningJob:
        common_fields = {
            "received_at": datetime(2024, 2, number),
            "languageworkedwith": "A",
        }
        rows = [
            common_fields
            | {
                "submission_id": number << 16 | n,
                "respondent": n,
                "languagewantednext": wanted_language,
            }
            for n in respondents
        ]
        write_rows(tmp_path / "feed" / f"{number}.parquet", "response_feed", rows)
        feed = read_feed(spark, str(tmp_path / "feed"))
        return jobs.track_transitions(feed, form, "language", str(tmp_path / "out"))

    form = Form(
        {"languageworkedwith": {"A": 1}, "languagewantednext": {"B": 1, "C": 2}}
    )
    assert collect_sorted_rows(process_revisions(1, range(6400), "B").result()) == [
        ("A", "B", 6400)
    ]
    late_job = process_revisions(2, range(3), "C")
    assert collect_sorted_rows(late_job.result()) == [("A", "B", 6397), ("A", "C", 3)]
    progress = late_job.query.lastProgress
    (state,) = progress.stateOperators
    assert (progress.numInputRows, state.numRowsUpdated, state.numRowsTotal) == (
        3,
        1,
        100,
    )


def track_wishes(spark, folder, number: int, *sent: tuple) -> jobs.RunningJob:
    """Write (respondent, submission ID, day, wanted languages) feed rows and track transitions."""
    rows = [
        {
            "respondent": respondent,
            "submission_id": submission_id,
            "submitted_at": day and datetime(2024, 1, day),
            "received_at": datetime(2024, 2, 1),
            "languageworkedwith": "A",
            "languagewantednext": wanted_languages,
        }
        for respondent, submission_id, day, wanted_languages in sent
    ]
    write_rows(folder / "feed" / f"{number}.parquet", "response_feed", rows)
    form = Form(
        {"languageworkedwith": {"A": 1}, "languagewantednext": {"B": 1, "C": 2}}
    )
    feed = read_feed(spark, str(folder / "feed"))
    return jobs.track_transitions(feed, form, "language", str(folder / "out"))


def test_only_newer_submissions_retract_transitions(spark, tmp_path):
    track = partial(track_wishes, spark, tmp_path)
    initial = [
        (-1, 1, 5, "B"),
        (0, 2, 5, "B"),
        (1, 3, None, "B"),
        (2, 4, 5, "B"),
        (3, 5, 5, "B"),
    ]
    assert collect_sorted_rows(track(1, *initial, *initial).result()) == [("A", "B", 5)]
    ignored = [(-1, 1, 5, "B"), (-1, 6, 4, "C"), (0, 7, None, "C"), (3, 5, 5, "C")]
    newer = [(1, 8, 1, "B;C"), (1, 9, 1, "C"), (2, 10, 6, None)]
    assert collect_sorted_rows(track(2, *ignored, *newer).result()) == [
        ("A", "B", 3),
        ("A", "C", 1),
    ]
    assert collect_sorted_rows(track(3).result()) == [("A", "B", 3), ("A", "C", 1)]
    assert collect_sorted_rows(track(4, *initial, (1, 11, 2, "")).result()) == [
        ("A", "B", 3)
    ]


def test_state_uses_native_operator_and_stays_small_with_many_revisions(
    spark, tmp_path
):
    job = track_wishes(
        spark, tmp_path, 1, *[(7, n, 1, "BC"[n % 2]) for n in range(5000)]
    )
    assert collect_sorted_rows(job.result()) == [("A", "C", 1)]
    (operator,) = job.query.lastProgress.stateOperators
    assert operator.operatorName == "stateStoreSave"
    (entry,) = (
        spark.read.format("statestore").load(f"{tmp_path}/out/progress").collect()
    )
    assert len(entry.value[0]) < 500, "bytes in the entry"


def test_running_query_keeps_output_table_up_to_date(spark, tmp_path, deliver):
    feed = read_feed(spark, f"{deliver(0)}/response_feed.parquet")
    job = jobs.track_salaries(feed, str(tmp_path / "out"), interval="100 milliseconds")
    try:
        for number in (1, 2):
            data_dir = deliver(number)
            # The first call may return based on a file listing started before the new file arrived.
            job.query.processAllAvailable()
            job.query.processAllAvailable()
            assert_same_rows(
                job.read(), run_sql(data_dir, streams_sql.STREAM_SALARY_STATISTICS)
            )
    finally:
        job.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quarantine_preserves_raw_answers(spark, awkward_dir, tmp_path):
    original_conf = spark.conf.getAll
    streams.stream_clean_submissions(spark, awkward_dir, str(tmp_path))
    raw_by_id = {
        row["submission_id"]: row for row in read_rows(awkward_dir, "response_feed")
    }
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/*").collect()
    assert {row.outcome for row in quarantined} == {
        "missing_critical",
        "no_language",
        "outlier",
    }
    assert all(
        row.raw.asDict().items() <= raw_by_id[row.submission_id].items()
        for row in quarantined
    )
    assert spark.conf.getAll == original_conf


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No feed"):
        streams.stream_land_submissions(spark, str(tmp_path))


def test_transition_stream_rejects_restart_with_changed_choices(
    spark, awkward_dir, tmp_path
):
    streams.stream_language_transitions(spark, awkward_dir, str(tmp_path / "out"))
    changed_dir = write_tables(
        tmp_path / "in", answer_choices=make_choice_rows(languageworkedwith=["C"])
    )
    with pytest.raises(ValueError, match="choices differ"):
        streams.stream_language_transitions(spark, changed_dir, str(tmp_path / "out"))
