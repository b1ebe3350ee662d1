"""Impute missing answers with the mode of each respondent's peer group.

Rows are counted per group *and* answer before the mode is selected. This spreads a large group
across many tasks, and the selection uses map-side aggregation. Ties go to the smallest answer.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.missing import (
    MISSING_TOKENS,
    null_if_missing,
    any_missing,
    is_missing,
)
from formsift.functions.sql import named
from formsift.operators.backoff import (
    FILL_LEVEL,
    fill_from_narrowest_group,
    explode_backoff_levels,
)
from formsift.operators.imputation import drop_missing
from formsift.operators.lookups import (
    Lookup,
    SizedTable,
    join_lookups,
    checkpoint_with_stats,
)
from formsift.operators.ranking import top_n_per_group
from formsift.sources.storage import checkpoint

PEER_ANSWER = "peer_answer"

# An aggregate function that can also merge its partial results (e.g. sum or min), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def _count_votes(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    tokens: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Count rows per group and answer. Missing values are counted under a null answer."""
    answer = null_if_missing(column, tokens).alias("answer")
    return df.groupBy(*map(named, keys), answer).agg(
        F.count("*").alias("n"), *extra_aggs
    )


def _select_modes(answer_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def filter_answered(agg_sql: str) -> str:
        return f"{agg_sql} FILTER (WHERE answer IS NOT NULL)"

    group_cols = [named(key) for key in keys]
    # Selecting a string uses a sort-based aggregate. A leading hash avoids most string comparisons.
    return (
        answer_counts.groupBy(F.xxhash64(*group_cols), *group_cols)
        .agg(
            F.expr(filter_answered("min(struct(-n AS lack, answer))")).alias("first"),
            F.expr(filter_answered("max(struct(n, answer))")).alias("last"),
            F.expr(filter_answered("sum(n)")).alias("n_donors"),
            F.expr("bool_or(answer IS NULL)").alias("has_gaps"),
        )
        .filter("first IS NOT NULL")
        .select(
            *group_cols,
            F.col("first.answer").alias(PEER_ANSWER),
            F.expr("-first.lack").alias("n_votes"),
            "n_donors",
            F.expr("first.answer != last.answer").alias("tied"),
            "has_gaps",
        )
    )


def compute_group_modes(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Return the mode of each group with at least one answer, excluding rows with a missing key.

    Columns: the keys, peer_answer (the mode), n_votes (its count), n_donors (rows with an answer),
    tied (another answer is equally frequent) and has_gaps (the group has missing answers).
    """
    return _select_modes(
        _count_votes(drop_missing(df, keys, tokens), column, keys, tokens), keys
    )


@dataclass(frozen=True)
class Election:
    """Per-group modes and imputation metrics, computed in a single table scan.

    `winners` holds the keys, peer_answer (the mode, or null if there is none) and n_gaps. Its
    metrics are n_voters (all rows), n_gaps (rows with a missing answer) and n_known (rows whose
    answer won't be `unknown` after imputation).
    """

    votes: DataFrame
    winners: SizedTable
    keys: Sequence[str]
    unknown: str

    @classmethod
    def hold(
        cls,
        df: DataFrame,
        column: str,
        keys: Sequence[str],
        unknown: str,
        tokens: Sequence[str] = MISSING_TOKENS,
        totals: Mapping[str, AggregateSpec] | None = None,
        all_groups: bool = False,
        keep_votes: bool = False,
    ) -> "Election":
        """Compute the group modes. `totals` adds metrics over the rows counted by n_known.

        By default, only groups with missing answers are stored. `all_groups` stores every group
        that has a mode instead, for imputing other tables. `keep_votes` also checkpoints the answer
        counts, so `commonest` doesn't rescan the table.
        """
        totals = totals or {}
        extra_aggs = [
            agg_fn(value).alias(f"_{name}") for name, (agg_fn, value) in totals.items()
        ]
        answer_counts = _count_votes(df, column, keys, tokens, *extra_aggs)
        answer_counts = checkpoint(answer_counts) if keep_votes else answer_counts
        combiners = {name: agg_fn for name, (agg_fn, _) in totals.items()} | {
            "n_known": F.sum
        }

        group_cols = [named(key) for key in keys]
        answer = F.col("answer")
        top_answer = F.min(F.when(answer.isNotNull(), F.struct(-F.col("n"), answer)))[
            "answer"
        ]
        mode = F.when(~any_missing(keys, tokens), top_answer)

        def aggregate_known_rows(
            agg_fn: Callable[[Column], Column], name: str
        ) -> Column:
            observed = agg_fn(F.when(answer != unknown, F.col(name)))
            observed_or_imputed = agg_fn(
                F.when(~answer.eqNullSafe(unknown), F.col(name))
            )
            return (
                F.when(mode != unknown, observed_or_imputed)
                .otherwise(observed)
                .alias(name)
            )

        group_stats = (
            answer_counts.withColumn("_n_known", F.col("n"))
            .groupBy(F.xxhash64(*group_cols).alias("_hash"), *group_cols)
            .agg(
                mode.alias(PEER_ANSWER),
                F.sum(F.when(answer.isNull(), F.col("n")).otherwise(0)).alias("n_gaps"),
                F.sum("n").alias("_n_voters"),
                *[
                    aggregate_known_rows(agg_fn, f"_{name}")
                    for name, agg_fn in combiners.items()
                ],
            )
        )
        metrics = {name: agg_fn(f"_{name}") for name, agg_fn in combiners.items()}
        for name in ("_n_voters", "n_gaps", "_n_known"):
            metrics[name.lstrip("_")] = F.coalesce(F.sum(name), F.lit(0))
        group_filter = (
            F.col(PEER_ANSWER).isNotNull() if all_groups else F.col("n_gaps") > 0
        )
        modes = checkpoint_with_stats(
            group_stats, group_filter, [*keys, PEER_ANSWER, "n_gaps"], **metrics
        )
        return cls(answer_counts, modes, keys, unknown)

    def hot_groups(self) -> tuple[int, ...]:
        """Return the skewed join keys for imputing the source table."""
        return self.winners.hot_keys(
            self.keys, "n_gaps", self.winners.figures["n_gaps"]
        )

    def commonest(self, n: int) -> dict[str, int]:
        """Return the n most frequent known answers after imputation, with their row counts."""
        imputed_counts = self.winners.table.select(PEER_ANSWER, "n_gaps")
        counts = (
            self.votes.select("answer", "n")
            .union(imputed_counts)
            .filter(F.col("answer") != self.unknown)
            .groupBy("answer")
            .agg(F.sum("n").alias("n"))
        )
        return dict(counts.orderBy(F.desc("n"), "answer").take(n))


def fill_from_peers(
    df: DataFrame,
    column: str,
    modes: Lookup,
    default: str,
    tokens: Sequence[str] = MISSING_TOKENS,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Impute a column's missing values with the group mode, falling back to `default`.

    Rows missing a value in any of `required_columns` have no peer group and use the default.
    """
    needs_lookup = is_missing(column, tokens) & ~any_missing(required_columns, tokens)
    candidates = (
        null_if_missing(column, tokens),
        F.when(needs_lookup, F.col(PEER_ANSWER)),
        F.lit(default),
    )
    joined = join_lookups(
        df, replace(modes, table=modes.table.drop("n_gaps")), needed=needs_lookup
    )
    return joined.withColumn(column, F.coalesce(*candidates)).drop(PEER_ANSWER)


def fill_with_backoff(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Impute missing values with the mode of the most specific peer group that has an answer.

    Each backoff level drops the last remaining key, ending with the whole table. `fill_level` is
    the number of keys used, or null if the row was not imputed.
    """
    answer_counts = (
        explode_backoff_levels(_count_votes(df, column, keys, MISSING_TOKENS), keys)
        .groupBy(FILL_LEVEL, *map(named, keys), "answer")
        .agg(F.sum("n").alias("n"))
    )
    incomplete_groups = _select_modes(answer_counts, [FILL_LEVEL, *keys]).filter(
        "has_gaps"
    )
    modes = incomplete_groups.select(FILL_LEVEL, *map(named, keys), PEER_ANSWER)
    normalized_df = df.withColumn(column, null_if_missing(column))
    return fill_from_narrowest_group(normalized_df, column, keys, modes, PEER_ANSWER)


def leave_one_out_accuracy(
    df: DataFrame, column: str, keys: Sequence[str], by: str
) -> DataFrame:
    """Compute the leave-one-out accuracy of group-mode imputation for each value of `by`.

    `by` must be one of the keys. No self-join is needed: a row is predicted correctly only if its
    answer is the group's mode and still ranks above the runner-up with its count reduced by one.
    """
    answer_counts = _count_votes(
        drop_missing(df, [*keys, column]), column, keys, MISSING_TOKENS
    )
    group_keys = ["_hash", *keys]
    hashed_counts = answer_counts.withColumn("_hash", F.xxhash64(*map(named, keys)))
    top_two = top_n_per_group(hashed_counts, group_keys, [F.desc("n"), "answer"], 2)
    mode_stats = top_two.groupBy(*map(named, group_keys)).agg(
        F.expr("max(n) AS n_winning"),
        F.expr("sum(n) = 1 AS is_alone"),
        F.expr("min_by(place, struct(int(place = 1) - n, answer)) = 1 AS still_wins"),
    )
    outcomes = mode_stats.select(
        named(by),
        F.expr("bigint(is_alone) AS n_alone"),
        F.expr("IF(still_wins AND NOT is_alone, n_winning, 0) AS n_right"),
    )
    return (
        outcomes.unionByName(
            answer_counts.select(named(by), "n"), allowMissingColumns=True
        )
        .groupBy(named(by))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n) - sum(n_alone) AS n_guessed"),
            F.expr("sum(n_right) AS n_right"),
        )
        .withColumn("accuracy", F.try_divide("n_right", "n_guessed"))
    )
