"""Test the state of stored tables after reruns, replays and interrupted writes."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from formsift.operators.merging import WAVES_SCHEMA, write_wave
from formsift.plans import encoding, waves
from formsift.plans.waves_sql import MERGE_FEED_INTO_SURVEY
from formsift.questionnaire import MULTI_VALUE_COLUMNS
from formsift.sources import versioned
from formsift.sources.storage import resolve_output_folder, get_shared_folder
from formsift.sources.tables import create_small_df, write_table
from formsift.sources.versioned import VersionedTable
from tests import awkward
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables

SCHEMA = "key int, value string"


def mock_cluster_session(**settings: str):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: settings.get("folder")
    )
    conf = {"spark.checkpoint.dir": settings.get("folder")}
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_output_defaults_to_checkpoint_dir():
    folder = resolve_output_folder(
        mock_cluster_session(folder="hdfs:///shared/"), "job"
    )
    assert folder.startswith("hdfs:///shared/job-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session())


def test_upserts_replace_rows_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    upserts = [
        (key, f"v{version}") for version, key in enumerate([1, None, 2, None, 1, 3, 2])
    ]
    for version, row in enumerate(upserts):
        table.add(create_small_df(spark, [row], SCHEMA), version)
    for version in range(len(upserts) + 1):
        expected = Counter(dict(upserts[:version]).items())
        assert Counter(collect_sorted_rows(table.read(before=version))) == expected
    folders = {Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()}
    assert folders == {"3-since-0", "5-since-4", "6-since-6"}


@pytest.mark.parametrize(("limit", "n_folders"), [(1 << 30, 2), (0, 5)])
def test_appends_are_compacted_below_size_limit(
    spark, tmp_path, monkeypatch, limit, n_folders
):
    monkeypatch.setattr(versioned, "MERGE_FACTOR", 2)
    monkeypatch.setattr(versioned, "MAX_MERGED_BYTES", limit)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in range(5):
        table.add(create_small_df(spark, [(1, "same")], SCHEMA), version)
    assert collect_sorted_rows(table.read()) == 5 * [(1, "same")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == n_folders


def test_replayed_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for value in ("first", "replayed"):
        table.add(create_small_df(spark, [(1, value)], SCHEMA), 0)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_small_df(spark, [(1, "old")], SCHEMA), 0)
    df = spark.range(0, 2, 1, 2).selectExpr("int(id) AS key", "'new' AS value")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            df.filter(F.assert_true(F.col("key") == 0, "made-up failure").isNull()), 1
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(df, table.next_version())
    assert collect_sorted_rows(table.read()) == [(0, "new"), (1, "new")]


def test_feed_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    tables = awkward.generate_tables()
    feed = tables.pop("response_feed")
    for i, batch in enumerate([feed[:90], feed[90:], feed[:90]]):
        folder = write_tables(tmp_path / str(i), **tables, response_feed=batch)
        merged_df = waves.merge_feed_into_survey(spark, folder, str(tmp_path / "out"))
    assert_same_rows(merged_df, run_sql(awkward_dir, MERGE_FEED_INTO_SURVEY))


def test_reloading_wave_overwrites_only_that_wave(spark, tmp_path):
    def load_wave(wave: str, *respondents: int) -> list[tuple]:
        df = create_small_df(
            spark, [[respondent] for respondent in respondents], "respondent int"
        )
        write_wave(df, wave, str(tmp_path))
        stored_df = spark.read.schema(WAVES_SCHEMA).parquet(str(tmp_path))
        return collect_sorted_rows(stored_df.select("wave", "respondent"))

    load_wave("2023/24", 1, 2)
    load_wave("next", 3)
    assert load_wave("2023/24", 4) == [("2023/24", 4), ("next", 3)]
    assert load_wave("2023/24") == [("next", 3)]


def test_stored_slot_mapping_decodes_one_hot_rows(spark, awkward_dir, tmp_path):
    encoded_df = encoding.one_hot_answers(spark, awkward_dir, str(tmp_path))
    slots_df = spark.read.parquet(f"{tmp_path}/slots").filter("column_name = 'age'")
    decoded_df = encoded_df.withColumn("slot", F.explode("hot_slots")).join(
        slots_df, "slot"
    )
    ages = [
        (row["respondent"], age)
        for row in awkward.generate_tables()["survey_responses"]
        if (age := (row["age"] or "").strip(" ")) in awkward.CHOICES["age"]
    ]
    assert collect_sorted_rows(decoded_df.select("respondent", "choice")) == sorted(
        ages
    )


def test_items_are_partitioned_by_column_without_sorting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    captured, original_conf = [], spark.conf.getAll

    def explain_and_write(df, path, partition_by):
        df.limit(0).write.saveAsTable(
            "probe", partitionBy=partition_by, path=f"{path}-probe"
        )
        explain_sql = "EXPLAIN INSERT INTO probe BY NAME SELECT * FROM items"
        df.createOrReplaceTempView("items")
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        captured.append((spark.sql(explain_sql).first().plan, max_writers))
        spark.catalog.dropTempView("items")
        spark.sql("DROP TABLE probe")
        return write_table(df, path, partition_by)

    monkeypatch.setattr(encoding, "write_table", explain_and_write)
    encoding.split_multi_value_answers(spark, awkward_dir, str(tmp_path))
    ((plan, max_writers),) = captured
    assert "WriteFiles" in plan
    assert "Sort" not in plan
    assert max_writers > len(MULTI_VALUE_COLUMNS)
    assert spark.conf.getAll == original_conf


def test_items_with_duplicate_or_null_ids_are_deduplicated_per_partition(
    spark, tmp_path
):
    answers = [
        (1, "a; b;a"),
        (1, "b;c"),
        (2, "a;;NA"),
        (3, None),
        (None, "d"),
        (None, "d "),
    ]
    rows = [
        {"respondent": key} | dict.fromkeys(MULTI_VALUE_COLUMNS, value)
        for key, value in answers
    ]
    data_dir = write_tables(tmp_path / "in", survey_responses=rows)
    encoding.split_multi_value_answers(spark, data_dir, str(tmp_path))
    for name in MULTI_VALUE_COLUMNS:
        stored_df = spark.read.parquet(f"{tmp_path}/items/column_name={name}")
        assert collect_sorted_rows(stored_df) == [
            (None, "d"),
            (1, "a"),
            (1, "b"),
            (1, "c"),
            (2, "a"),
        ]
