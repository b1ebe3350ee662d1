"""Evaluate imputation rules against known answers using cross-validation.

Each known value is predicted by a rule fitted on the other folds. Rules are fitted on counts, and
out-of-fold counts are the totals minus the fold's own. All folds are therefore evaluated at once
on aggregated counts, instead of running each rule once per fold.

The backtests return *trials*: column_name, fill_rule, n_rows (the trial's weight) and `error`,
which is null where the rule makes no prediction.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions import moments
from formsift.functions.missing import any_missing, is_missing
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import named
from formsift.operators.backoff import (
    FILL_LEVEL,
    fill_from_narrowest_group,
    explode_backoff_levels,
)
from formsift.operators.columns import unpivot_columns
from formsift.operators.lookups import (
    join_lookups,
    hot_key_depth,
    checkpoint_with_stats,
)
from formsift.operators.ranking import histogram, medians, order_statistics
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df

N_FOLDS = 5
FOLD = "_fold"

# The narrowest level at which a row's group is hot, i.e. too large for a single task.
_HOT_LEVEL = "_hot_level"

# Makes each log-scale bucket about 9% wide. The bucket width doesn't affect results.
_BANDS_PER_DOUBLING = 8


def with_folds(df: DataFrame, key: str) -> DataFrame:
    """Assign folds by an integer key to prevent leakage between rows of the same respondent."""
    return df.withColumn(FOLD, F.pmod(named(key), F.lit(N_FOLDS)).cast("int"))


def backtest_column_fills(
    df: DataFrame, modes: Sequence[str], constants: Mapping[str, str]
) -> DataFrame:
    """Backtest the 'mode' rule on the `modes` columns, and 'constant' on those that have one."""
    answers_df = unpivot_columns(df, modes, [FOLD]).filter(~is_missing("answer"))
    counts_df = checkpoint(
        answers_df.groupBy("column_name", FOLD, "answer").agg(_n_rows())
    )
    # Safe to broadcast: one row per column and fold.
    modes_df = F.broadcast(_winners_of_other_folds(counts_df, ["column_name"]))
    predictions_df = counts_df.join(modes_df, ["column_name", FOLD], "left")
    trial_dfs = [
        _unpivot_errors(
            predictions_df, F.col("column_name"), mode=_zero_one_loss(F.col("winner"))
        )
    ]
    for name, fill_value in constants.items():
        column_counts_df = counts_df.filter(F.col("column_name") == name)
        trial_dfs.append(
            _unpivot_errors(
                column_counts_df,
                F.lit(name),
                constant=_zero_one_loss(F.lit(fill_value)),
            )
        )
    return reduce(DataFrame.union, trial_dfs)


def backtest_group_fills(
    df: DataFrame, column: str, keys: Sequence[str], sentinel: str
) -> DataFrame:
    """Backtest 'backoff' and 'peers', which uses only the narrowest group and never `sentinel`."""
    key_cols = [named(key) for key in keys]
    known_df = df.filter(~is_missing(column))
    votes = checkpoint(
        known_df.groupBy(*key_cols, FOLD, named(column).alias("answer")).agg(_n_rows())
    )
    votes = votes.withColumn(
        _HOT_LEVEL, hot_key_depth(votes, keys, _choose_partition_count(votes))
    )
    # Only hot groups are aggregated across tasks and joined back. There are few at any table size.
    hot_votes_df = explode_backoff_levels(votes, keys).filter(
        F.col(FILL_LEVEL) <= F.col(_HOT_LEVEL)
    )
    modes_df = _winners_of_other_folds(hot_votes_df, [FILL_LEVEL, *keys])
    hot_predictions_df = _predict_from_narrowest_group(votes, keys, modes_df, "winner")
    predictions_df = _predict_within_partitions(hot_predictions_df, keys)
    prediction = F.col("guess")
    peer_prediction = F.when(
        (F.col(FILL_LEVEL) == len(keys)) & (prediction != sentinel), prediction
    )
    return _unpivot_errors(
        predictions_df,
        F.lit(column),
        peers=_zero_one_loss(peer_prediction),
        backoff=_zero_one_loss(prediction),
    )


def backtest_numeric_fills(
    df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Backtest the 'mean' and 'group_median' rules on positive numbers, using absolute error."""
    parsed_df = df.withColumn(column, parse_positive_number(df, column))
    counts_df = histogram(parsed_df, [*keys, FOLD], column).table
    value = F.col("value")
    n_rows = F.col("n_rows")
    fold = F.col(FOLD)
    mean_aggs = [
        moments.mean(F.when(fold != held_out, value), n_rows)
        for held_out in range(N_FOLDS)
    ]
    out_of_fold_mean = F.lit(list(counts_df.agg(*mean_aggs).first())).cast(
        "array<double>"
    )[fold]

    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), fold)
    collapsed_df = _collapse_tails(
        explode_backoff_levels(counts_df, keys), [FILL_LEVEL, *keys]
    )
    training_df = collapsed_df.withColumn(FOLD, F.explode(other_folds))
    group_keys = [FILL_LEVEL, FOLD, *keys]
    medians_df = medians(
        histogram(training_df, group_keys, "value", n_rows), group_keys
    )
    errors = {
        "mean": F.abs(value - out_of_fold_mean),
        "group_median": F.abs(value - F.col("guess")),
    }
    return _unpivot_errors(
        _predict_from_narrowest_group(counts_df, keys, medians_df, "median"),
        F.lit(column),
        **errors,
    )


def summarize_errors(
    trial_dfs: Sequence[DataFrame], rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute n_known, n_guessed and mean_error per column and rule, even those with no trials."""
    rules_df = create_small_df(
        trial_dfs[0].sparkSession, rules, "column_name string, fill_rule string"
    )
    return (
        reduce(
            DataFrame.union,
            trial_dfs,
            rules_df.selectExpr("*", "0L AS n_rows", "NULL AS error"),
        )
        .groupBy("column_name", "fill_rule")
        .agg(
            F.expr("sum(n_rows) AS n_known"),
            F.expr("sum(IF(error IS NULL, 0, n_rows)) AS n_guessed"),
            moments.mean(F.col("error"), F.col("n_rows")).alias("mean_error"),
        )
    )


def _n_rows() -> Column:
    return F.count("*").alias("n_rows")


def _zero_one_loss(guess: Column) -> Column:
    return (guess != F.col("answer")).cast("double")


def _unpivot_errors(
    counts_df: DataFrame, column_name: Column, **errors: Column
) -> DataFrame:
    error_cols = [error.alias(rule) for rule, error in errors.items()]
    wide_df = counts_df.select(column_name.alias("column_name"), "n_rows", *error_cols)
    long_df = wide_df.unpivot(["column_name", "n_rows"], None, "fill_rule", "error")
    return long_df.select("column_name", "fill_rule", "n_rows", "error")


def _winners_of_other_folds(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the out-of-fold mode for each group and each fold present in that group."""
    key_cols = [named(key) for key in keys]
    folds = range(N_FOLDS)
    fold_counts = [
        F.expr(f"sum(IF({FOLD} = {fold}, n_rows, 0)) AS in{fold}") for fold in folds
    ]
    modes_sql = ", ".join(
        f"IF(sum(in{fold}) > 0, (min(struct(in{fold} - total, answer)) "
        f"FILTER (WHERE total > in{fold})).answer, NULL)"
        for fold in folds
    )
    return (
        votes.groupBy(*key_cols, "answer")
        .agg(F.sum("n_rows").alias("total"), *fold_counts)
        .groupBy(F.xxhash64(*key_cols), *key_cols)
        .agg(F.expr(f"array({modes_sql})").alias("winners"))
        .select(*key_cols, F.posexplode("winners").alias(FOLD, "winner"))
        .filter("winner IS NOT NULL")
    )


def _choose_partition_count(votes: DataFrame) -> int:
    """Return a high partition count, since whole groups cause skew and are sorted at each level."""
    return 4 * int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _predict_within_partitions(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update `guess` and its level from the narrowest non-hot group with a prediction, if any.

    Votes are shuffled once, by their widest non-hot group. Narrower groups are nested in it, so
    they are co-located in one partition. Votes with only hot groups are distributed by answer.
    """
    hash_cols = [*map(named, keys), F.col("answer")]
    prefix_hashes = [F.xxhash64(*hash_cols[: i + 1]) for i in range(len(hash_cols))]
    partition_key = F.array(*prefix_hashes)[F.col(_HOT_LEVEL)]
    partitioned_df = votes.withColumn("_lot", partition_key).repartition(
        _choose_partition_count(votes), "_lot"
    )
    for level in range(1, len(keys) + 1):
        # A leading hash in the sort key avoids most string comparisons.
        hashed_df = partitioned_df.withColumn("_hash", prefix_hashes[level - 1])
        is_colocated = (F.col(_HOT_LEVEL) < level) & ~any_missing(keys[:level])
        candidate = F.when(is_colocated, F.col("winner"))
        updates = {
            "guess": F.coalesce(candidate, "guess"),
            FILL_LEVEL: F.coalesce(F.when(candidate.isNotNull(), level), FILL_LEVEL),
        }
        partitioned_df = _with_out_of_fold_mode(
            hashed_df, ["_hash", "_lot", *keys[:level]]
        ).withColumns(updates)
    return partitioned_df.drop("_hash", "_lot", "winner")


def _with_out_of_fold_mode(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's out-of-fold mode as `winner`. Each group is processed by a single task."""
    group_window = Window.partitionBy(*map(named, keys))
    answer_window = Window.partitionBy(*map(named, keys), "answer")
    out_of_fold_counts = {
        f"_outside{fold}": F.expr(f"sum(IF({FOLD} = {fold}, 0, n_rows))").over(
            answer_window
        )
        for fold in range(N_FOLDS)
    }
    fold_modes = [
        F.expr(f"min(IF({n} > 0, struct(-{n}, answer), NULL))").over(group_window)
        for n in out_of_fold_counts
    ]
    out_of_fold_mode = F.array(*[mode["answer"] for mode in fold_modes])[F.col(FOLD)]
    return (
        votes.withColumns(out_of_fold_counts)
        .withColumn("winner", out_of_fold_mode)
        .drop(*out_of_fold_counts)
    )


def _collapse_tails(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce cardinality by setting each group's lower tail to 0 and its upper tail to infinity.

    The middle values of any union of folds lie between those of the individual folds. Only values
    outside that range change, so every combination of folds keeps its exact median. The range is
    computed from per-bucket counts, which take far fewer rows than per-value counts.
    """
    bucketed_df = counts_df.withColumn(
        "_band", F.floor(F.log2("value") * _BANDS_PER_DOUBLING)
    )
    fold_keys = [*keys, FOLD]
    median_ranks = {
        "_low": F.expr("(group_weight + 1) div 2"),
        "_high": F.expr("group_weight div 2 + 1"),
    }
    # A struct makes the join null-safe, since coarser levels have null keys.
    join_key = F.struct(*map(named, keys)).alias("_group")
    bounds_df = (
        order_statistics(
            histogram(bucketed_df, fold_keys, "_band", F.col("n_rows")),
            fold_keys,
            median_ranks,
        )
        .groupBy(join_key)
        .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    )
    value_expr = "CASE WHEN _band < _low THEN 0 WHEN _band > _high THEN double('inf') ELSE value END"
    joined_df = join_lookups(
        bucketed_df.select("*", join_key), checkpoint_with_stats(bounds_df).by("_group")
    )
    return joined_df.withColumn("value", F.expr(value_expr)).select(
        *map(named, counts_df.columns)
    )


def _predict_from_narrowest_group(
    counts_df: DataFrame, keys: Sequence[str], groups_df: DataFrame, value_column: str
) -> DataFrame:
    """Add `guess` and its level from the narrowest group with a prediction for the row's fold."""
    unfilled_df = counts_df.withColumn(
        "guess", F.lit(None).cast(groups_df.schema[value_column].dataType)
    )
    # Treat the fold as a leading key that backoff never drops.
    fold_groups_df = groups_df.withColumn(FILL_LEVEL, F.col(FILL_LEVEL) + 1)
    predictions_df = fill_from_narrowest_group(
        unfilled_df, "guess", [FOLD, *keys], fold_groups_df, value_column
    )
    return predictions_df.withColumn(FILL_LEVEL, F.col(FILL_LEVEL) - 1)
