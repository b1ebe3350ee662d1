"""Detection of duplicate keys, duplicate rows and responses resubmitted under a new id.

Duplicates are rare, so the operators that list them first find candidates by shuffling an 8-byte
key, then compare full rows only among those. Rows are grouped rather than compared pairwise, so
this scales to any number of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from formsift.functions.missing import count_missing, join_matching_names
from formsift.functions.sql import named, quoted
from formsift.operators.lookups import (
    SizedTable,
    join_lookups,
    semi_join,
    checkpoint_with_stats,
)
from formsift.reporting import warn
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df

_HASH = "_hash"


def repeated_keys(df: DataFrame, key: str) -> SizedTable:
    """Return each duplicate key with its n_rows. Null is treated as a key value."""
    counts = df.groupBy(named(key)).agg(F.count("*").alias("n_rows"))
    return checkpoint_with_stats(counts.filter("n_rows > 1"))


def _filter_by_keys_or_null(df: DataFrame, key: str, keys: SizedTable) -> DataFrame:
    """Semi-join on `keys`, then add the null-key rows, since a join never matches nulls."""
    return semi_join(df, keys.by(key)).union(df.filter(named(key).isNull()))


def audit_duplicates(df: DataFrame, key: str, n_shown: int = 5) -> DataFrame:
    """Return one row of total_rows, distinct_keys, repeated_keys and surplus_rows in one scan.

    Three identical rows count as two surplus rows. The most frequent duplicate keys are logged in
    a warning. If the key column is absent, a warning is logged and both key counts are null.
    """
    row_counts = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    n_rows = F.expr("coalesce(sum(_copies), 0) AS n_rows")
    if key in df.columns:
        observation = Observation()
        top_keys = (
            row_counts.groupBy(named(key))
            .agg(F.sum("_copies").alias("_copies"), F.count("*").alias("_versions"))
            .observe(
                observation,
                n_rows,
                F.expr("coalesce(sum(_versions), 0) AS n_different"),
                F.expr("count(*) AS n_keys"),
                F.expr("count_if(_copies > 1) AS n_repeated"),
            )
            .select(named(key), "_copies")
            .orderBy(F.desc("_copies"), named(key))
            .take(n_shown)
        )
        stats = observation.get
        if n_repeated := stats["n_repeated"]:
            top_counts = {value: n for value, n in top_keys if n > 1}
            warn(
                "%d values of %s repeat. Rows of the commonest: %s",
                n_repeated,
                key,
                top_counts,
            )
    else:
        warn("There is no column %s, so ids aren't checked", key)
        stats = (
            row_counts.agg(n_rows, F.count("*").alias("n_different")).first().asDict()
        )
    total = stats["n_rows"]
    return create_small_df(
        df.sparkSession,
        [
            (
                total,
                stats.get("n_keys"),
                stats.get("n_repeated"),
                total - stats["n_different"],
            )
        ],
        "total_rows bigint, distinct_keys bigint, repeated_keys bigint, surplus_rows bigint",
    )


def find_key_conflicts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return n_rows, n_versions and differing_columns for each duplicate key."""
    compare_cols = [named(name) for name in (key, *columns)]
    selected_df = df.select(*compare_cols)
    versions = (
        _filter_by_keys_or_null(selected_df, key, repeated_keys(selected_df, key))
        .groupBy(*compare_cols)
        .agg(F.count("*").alias("_copies"))
    )

    def has_conflict(column: str) -> Column:
        return F.expr(
            f"min({column}) < max({column}) OR count({column}) NOT IN (0, count(*))"
        )

    differing_columns = join_matching_names(
        {name: has_conflict(quoted(name)) for name in columns}
    )
    return (
        versions.groupBy(named(key))
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter("n_rows > 1")
    )


def keep_most_complete(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the fewest missing values.

    Ties are broken by ascending column values, nulls first.
    """
    record = F.struct(count_missing(columns).alias("_gaps"), *map(named, columns))
    deduplicated = df.groupBy(named(key)).agg(F.min(record).alias("_best"))
    return deduplicated.select(named(key), "_best.*").drop("_gaps")


def find_duplicate_answers_across_keys(
    df: DataFrame, key: str, columns: Sequence[str], min_answers: int
) -> DataFrame:
    """Find groups of different keys with identical answers.

    Returns one row per group and key, with the group's first_key and n_keys. Rows with fewer than
    `min_answers` answers are ignored, because nearly empty responses can match by chance.
    """
    key_col = named(key)
    answer_cols = [named(name) for name in columns]
    responses = df.filter(count_missing(columns) <= len(columns) - min_answers).select(
        key_col, *answer_cols, F.xxhash64(*answer_cols).alias(_HASH)
    )
    is_shared = (F.min(key_col) < F.max(key_col)).alias("is_shared")
    shared_hashes = checkpoint_with_stats(
        responses.groupBy(_HASH).agg(is_shared).filter("is_shared").select(_HASH)
    )
    candidates = semi_join(responses, shared_hashes.by(_HASH)).distinct()
    members = checkpoint(
        candidates.select(key_col, _null_safe_join_key(answer_cols).alias("answers"))
    )
    groups = members.groupBy("answers").agg(
        F.min(key_col).alias("first_key"), F.count(key_col).alias("n_keys")
    )
    return (
        join_lookups(members, checkpoint_with_stats(groups).by("answers"))
        .filter(named(key).isNotNull() & (F.col("n_keys") > 1))
        .drop("answers")
    )


def _null_safe_join_key(columns: Sequence[Column]) -> Column:
    """Build a JSON join key that matches if and only if all values match, including nulls."""
    return F.to_json(F.array(*[column.cast("string") for column in columns]))
