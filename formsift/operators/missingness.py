"""Missing-value analysis: counts, token variants and co-occurrence patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsift.functions.missing import (
    MISSING_TOKENS,
    NO_ANSWER_TOKENS,
    is_missing,
    join_matching_names,
)
from formsift.functions.numbers import percent, share
from formsift.functions.sql import named, quoted
from formsift.operators.columns import column_names_df, unpivot_columns
from formsift.operators.profiling import aggregate_per_column

NULL_TOKEN = "<null>"


def missing_profile(
    df: DataFrame,
    tokens: Sequence[str] = NO_ANSWER_TOKENS,
    n_samples: int = 3,
    sample_width: int = 15,
) -> DataFrame:
    """Return missing_count, missing_pct and sample_values for each column.

    `sample_values` lists the most frequent raw missing values, with null shown as 'None'. It is
    also 'None' for a column with no missing values.
    """
    # Non-missing values collapse into one group per column, so only missing values are shuffled.
    missing_flag = F.col("is_gap")
    variant_counts = (
        unpivot_columns(df, df.columns)
        .withColumn("is_gap", is_missing("answer", tokens))
        .groupBy(
            "column_name",
            "is_gap",
            F.when(missing_flag, F.col("answer")).alias("spelling"),
        )
        .count()
        .unionByName(
            column_names_df(df.sparkSession, df.columns), allowMissingColumns=True
        )
    )
    rank_window = Window.partitionBy("column_name").orderBy(
        missing_flag.desc(), F.desc("count"), "spelling"
    )
    display_text = F.coalesce(F.substring("spelling", 1, sample_width), F.lit("None"))
    sample = F.when(
        missing_flag & (F.col("place") <= n_samples),
        F.struct("place", display_text.alias("text")),
    )
    sample_values = F.when(
        F.size("samples") > 0, F.array_join("samples.text", ", ")
    ).otherwise("None")
    return (
        variant_counts.withColumn("place", F.row_number().over(rank_window))
        .groupBy("column_name")
        .agg(
            F.sum(F.when(missing_flag, F.col("count")).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum("count").alias("n_rows"),
            F.sort_array(F.collect_list(sample)).alias("samples"),
        )
        .select(
            "column_name",
            "missing_count",
            percent("missing_count", "n_rows").alias("missing_pct"),
            sample_values.alias("sample_values"),
        )
    )


def count_missing_tokens(
    df: DataFrame,
    columns: Sequence[str],
    tokens: Sequence[str] = NO_ANSWER_TOKENS,
    cleaning_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Count rows and raw variants per column and token, flagging tokens that cleaning detects."""
    token = F.coalesce(F.lower(F.trim("answer")), F.lit(NULL_TOKEN))
    return (
        unpivot_columns(df, columns)
        .filter(is_missing("answer", tokens))
        .groupBy("column_name", "answer")
        .count()
        .groupBy("column_name", token.alias("token"))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings"))
        .withColumn(
            "seen_by_cleaning", F.col("token").isin(NULL_TOKEN, *cleaning_tokens)
        )
    )


def count_missing_patterns(
    df: DataFrame,
    columns: Sequence[str],
    critical_columns: Sequence[str],
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Count rows per combination of missing columns, flagging those with a critical column."""
    patterns = df.groupBy(
        *[is_missing(name, tokens).alias(name) for name in columns]
    ).agg(F.count("*").alias("n_rows"))
    total_rows = df.select(F.count("*")).scalar()
    return patterns.select(
        join_matching_names({name: named(name) for name in columns}).alias(
            "missing_columns"
        ),
        F.expr(" + ".join(f"int({quoted(name)})" for name in columns)).alias(
            "n_missing"
        ),
        "n_rows",
        (F.col("n_rows") / total_rows).alias("share"),
        F.expr(" OR ".join(map(quoted, critical_columns)) or "false").alias("dropped"),
    )


def count_break_offs(
    df: DataFrame, questions: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Count survey break-offs per question. `questions` must be in form order.

    A row *stops* at the question after its last answer. It *reaches* every question up to that one,
    and *skips* any earlier question it leaves unanswered. `stop_rate` is n_stopped / n_reached.

    A stop at the last question is indistinguishable from a skip. Those rows are counted in
    `n_unclear`, and the last question's stop_rate is null.
    """
    numbered_questions = list(enumerate(questions, start=1))
    flags_df = df.select(
        *[is_missing(name, tokens).alias(f"gap{i}") for i, name in numbered_questions]
    )
    cases = " ".join(
        f"WHEN NOT gap{i} THEN {i + 1}" for i, _ in reversed(numbered_questions)
    )
    metrics = {
        name: {
            "question_no": str(i),
            "n_reached": f"count_if(stop >= {i})",
            "n_skipped": f"count_if(stop > {i} AND gap{i})",
            "n_stopped": f"count_if(stop = {i} AND stop < {len(questions)})",
            "n_unclear": f"count_if(stop = {i} AND stop = {len(questions)})",
        }
        for i, name in numbered_questions
    }
    counts = aggregate_per_column(
        flags_df.withColumn("stop", F.expr(f"CASE {cases} ELSE 1 END")), metrics
    )
    is_before_last = F.col("question_no") < len(questions)
    return counts.withColumn(
        "stop_rate", F.when(is_before_last, share("n_stopped", "n_reached"))
    )
