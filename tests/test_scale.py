"""Test query plans and partition distribution for large and skewed tables."""

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formsift.cli import JOBS
from formsift.functions.items import ItemLayout
from formsift.operators import (
    duplicates,
    itemsets,
    lookups,
    missingness,
    profiling,
    sketches,
)
from formsift.operators.lookups import (
    SMALL_TABLE_SETTING,
    join_lookups,
    split_by_match,
    semi_join,
    checkpoint_with_stats,
)
from formsift.operators.peers import Election, fill_from_peers
from formsift.operators.ranking import with_running_totals, with_previous_row
from formsift.plans import cleaning
from formsift.sources.csv_files import read_csv
from formsift.sources.tables import create_small_df, write_table
from tests.support import collect_sorted_rows


def create_skewed_df(spark):
    """Create a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 24_000, 1, 8).selectExpr("id", key)


def create_even_keys_df(spark):
    return checkpoint_with_stats(
        spark.range(0, 24_000, 2).selectExpr("id AS key", "-id AS value")
    )


def largest_task_share(df, key: int | None) -> float:
    """Return the largest fraction of a key's rows in any single partition."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row.key == key)
    return max(partition_counts.values()) / partition_counts.total()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_only_small_lookups_are_broadcast(spark, spark_at_scale, capsys):
    small_df, large_df = (
        join_lookups(create_skewed_df(s), create_even_keys_df(s).by("key"))
        for s in (spark, spark_at_scale)
    )
    assert "BroadcastHashJoin" in get_query_plan(small_df, capsys)
    assert "Broadcast" not in get_query_plan(large_df, capsys)


def test_hot_and_null_keys_are_spread_across_partitions(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    lookup = create_even_keys_df(spark_at_scale)
    for key in (0, None):
        assert largest_task_share(df.join(lookup.table, "key", "left"), key) == 1
        assert largest_task_share(join_lookups(df, lookup.by("key")), key) < 1 / 2


def test_salted_joins_match_unsalted_joins(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    lookup = create_even_keys_df(spark_at_scale).by("key")
    results = [
        join_lookups(df, lookup),
        semi_join(df, lookup),
        *split_by_match(df, lookup),
    ]
    for salted_df, how in zip(results, ["left", "left_semi", "left_semi", "left_anti"]):
        unsalted_df = df.join(lookup.table, "key", how).select(salted_df.columns)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_split_by_match_outputs_reuse_one_shuffle(spark_at_scale, capsys):
    matched_df, unmatched_df = split_by_match(
        create_skewed_df(spark_at_scale), create_even_keys_df(spark_at_scale).by("key")
    )
    union_df = matched_df.union(unmatched_df)
    assert len(union_df.collect()) == 24_000
    final_plan = get_query_plan(union_df, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Range") == 1


def test_split_by_match_prefilters_most_rows_before_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "4000")
    df = create_skewed_df(session)
    lookup = checkpoint_with_stats(
        session.range(1, 24_000, 50).selectExpr("id AS key")
    ).by("key")
    assert not lookup.is_small
    shuffled_counts = []
    salted_join = lookups._salted_join

    def count_and_join(input_df, *args):
        shuffled_counts.append(input_df.count())
        return salted_join(input_df, *args)

    monkeypatch.setattr(lookups, "_salted_join", count_and_join)
    for split_df, how in zip(split_by_match(df, lookup), ["left_semi", "left_anti"]):
        assert collect_sorted_rows(split_df) == collect_sorted_rows(
            df.join(lookup.table, "key", how).select(df.columns)
        )
    assert 160 <= sum(shuffled_counts) < 1000


@pytest.mark.parametrize(
    "name", ["split_multi_value_answers", "merge_feed_into_survey"]
)
def test_prefilter_does_not_change_job_results(spark, sample_dir, monkeypatch, name):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    expected_df = JOBS[name](spark, sample_dir)
    monkeypatch.setattr(lookups, "_screen_words", lambda lookup: 64)
    assert Counter(JOBS[name](session, sample_dir).collect()) == Counter(
        expected_df.collect()
    )


def test_skewed_group_is_ranked_across_partitions(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    ranked_df = with_running_totals(
        checkpoint_with_stats(df), ["key"], [F.desc("id")], F.lit(1)
    )
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(F.desc("id")))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        df.select("*", row_number - 1, F.count("*").over(window))
    )
    assert largest_task_share(ranked_df, 0) < 1 / 2


def test_previous_row_in_skewed_group_matches_lag_across_partitions(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    lagged_df = with_previous_row(checkpoint_with_stats(df), "key", ["id"])
    expected_df = df.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted_rows(
        lagged_df.select("id", "previous.id")
    ) == collect_sorted_rows(expected_df)
    assert largest_task_share(lagged_df, 0) < 1


def test_itemset_counts_are_exact_when_per_task_limits_are_exceeded(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_TASK", 15)
    monkeypatch.setattr(itemsets, "BASKET_BITS_PER_TASK", 10 * 64)
    rng = random.Random(3)
    layout = ItemLayout.of("abcdefg")
    baskets = [sorted(rng.sample(layout.names, rng.randint(1, 7))) for _ in range(50)]
    df = create_small_df(
        spark, [[";".join(basket)] for basket in baskets], "cell string"
    )
    result_df = itemsets.find_frequent_itemsets(
        df, layout.pack("cell", layout.names), layout, Fraction(1, 5), range(2, 5)
    )
    counts = Counter(
        itemset for b in baskets for k in (2, 3, 4) for itemset in combinations(b, k)
    )
    expected = {itemset: count for itemset, count in counts.items() if count >= 10}
    assert {tuple(row["items"]): row.n_rows for row in result_df.collect()} == expected


def test_rule_mining_handles_a_thousand_items(spark):
    layout = ItemLayout.of(f"L{n:03}" for n in range(1000))
    rows = [(f"L{n:03};L{n + 1:03}", f"L{n + 2:03}") for n in range(990)]
    rows += 10 * [("L007;L500", "L999")]
    df = create_small_df(spark, rows, "used string, wanted string")
    packed_df = df.select(
        *[layout.pack(name, layout.names).alias(name) for name in df.columns]
    )
    rules_df = itemsets.mine_adoption_rules(
        packed_df, layout, Fraction(1, 100), Fraction(1, 5)
    )
    assert collect_sorted_rows(rules_df) == [
        ("L007", "L500", "L999", 10, 10, 1.0, 100.0)
    ]


def count_scans(spark, data_dir: str, job) -> float:
    """Return the number of times a job scans the selected responses."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = cleaning.read_selected_responses(spark, data_dir)
    job(raw_df.mapInArrow(count_rows, raw_df.schema)).collect()
    return rows_read.value / raw_df.count()


def test_large_table_is_audited_and_cleaned_within_six_scans(
    spark_at_scale, awkward_dir, tmp_path
):
    write = partial(write_table, path=f"{tmp_path}/rows")
    clean = partial(
        cleaning.clean_table, write=write, report_file=f"{tmp_path}/report.json"
    )
    assert count_scans(spark_at_scale, awkward_dir, clean) <= 6
    audit = partial(duplicates.audit_duplicates, key="respondent")
    assert count_scans(spark_at_scale, awkward_dir, audit) == 1


def test_hot_group_without_donors_is_detected_from_value_counts(spark_at_scale):
    df = create_skewed_df(spark_at_scale).selectExpr("*", "string(NULL) AS pet")
    group_modes = Election.hold(df, "pet", ["key"], "Unknown")
    mode_lookup = group_modes.winners.by("key", hot=group_modes.hot_groups())
    assert len(mode_lookup.hot) == 2
    assert (
        largest_task_share(fill_from_peers(df, "pet", mode_lookup, "Unknown"), 0)
        < 1 / 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "drop_missing_critical",
        "fill_salary_mean",
        "fill_modes",
        "salary_zscores",
        "one_hot_answers",
    ],
)
def test_imputation_and_scoring_avoid_shuffles_and_python_udfs(
    spark, awkward_dir, capsys, name
):
    plan = get_query_plan(JOBS[name](spark, awkward_dir), capsys)
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "remarks" not in plan


def test_scan_prunes_unused_columns(spark, awkward_dir, capsys):
    plan = get_query_plan(JOBS["major_role_crosstab"](spark, awkward_dir), capsys)
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<undergradmajor:string,devtype:string>" in plan


@pytest.mark.parametrize(
    ("operator", "n_rows"),
    [
        (lambda df: profiling.describe(df, infer_types=True), 130),
        (lambda df: profiling.top_answers(df, df.columns, 1), 130),
        (lambda df: missingness.count_break_offs(df, df.columns), 130),
        (missingness.missing_profile, 130),
        (sketches.distinct_estimates, 130),
        (lambda df: duplicates.audit_duplicates(df, "q0"), 1),
        (
            lambda df: duplicates.find_duplicate_answers_across_keys(
                df, "q0", df.columns[1:], 8
            ),
            2,
        ),
    ],
)
def test_wide_csv_queries_can_be_planned_and_compiled(
    spark, tmp_path, operator, n_rows
):
    header = ",".join(f"q{i}" for i in range(130))
    (tmp_path / "wide.csv").write_text(
        "\n".join([header, *(key + ",x" * 129 for key in "112")])
    )
    assert len(operator(read_csv(spark, str(tmp_path))).collect()) == n_rows
