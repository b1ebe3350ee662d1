"""Descriptive statistics for whole tables, each computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formsift.functions import moments
from formsift.functions.missing import MISSING_TOKENS, null_if_missing, is_missing
from formsift.functions.numbers import (
    INFERRED_TYPES,
    parse_finite_number,
    parse_finite_numbers,
    percent,
    share,
    infer_cell_types,
)
from formsift.functions.sql import named, quoted, sql_string_list, text_literal
from formsift.operators.columns import count_answers, text_columns, unpivot_columns
from formsift.operators.ranking import top_n_per_group
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute SQL aggregates for several columns at once, and return one row per column.

    `metrics` maps each column_name to its named aggregates. Each task shuffles a single row.
    """
    struct_exprs = []
    for name, aggregates in metrics.items():
        fields = ", ".join(f"{sql} AS {metric}" for metric, sql in aggregates.items())
        struct_exprs.append(f"struct({text_literal(name)} AS column_name, {fields})")
    return df.agg(F.expr(f"array({', '.join(struct_exprs)})").alias("rows")).select(
        F.inline("rows")
    )


def describe(df: DataFrame, infer_types: bool = False) -> DataFrame:
    """Compute the count, mean, sample stddev, min and max of every numeric and string column.

    Numeric statistics cover finite values, including those parsed from strings. min_text and
    max_text are set for string columns. With `infer_types`, all columns must be strings, and each
    gets the narrowest `inferred_type` that fits all its values: 'integer', 'double' or 'string'.
    This avoids the extra pass that a reader's schema inference requires.

    Only columns with values whose squares overflow or underflow are scanned a second time.
    """
    string_columns = text_columns(df)
    # Don't alias source columns alongside these arrays: Catalyst would infer a constraint per subset.
    parsed_columns = {
        "_numbers": parse_finite_numbers(string_columns),
        "_kinds": infer_cell_types(string_columns),
    }
    metrics = {}
    for i, field in enumerate(df.schema):
        column_sql = quoted(field.name)
        is_string = field.name in string_columns
        if is_string:
            number_sql = f"_numbers[{string_columns.index(field.name)}]"
        elif isinstance(field.dataType, NumericType):
            number_sql = f"_number{i}"
            parsed_columns[number_sql] = parse_finite_number(df, field.name)
        else:
            continue
        metrics[field.name] = {
            "column_no": str(i + 1),
            "total_rows": "count(*)",
            "non_null": f"count({column_sql})",
            "mean": f"avg({number_sql})",
            "stddev": f"stddev_samp({number_sql})",
            "min_number": f"min({number_sql})",
            "max_number": f"max({number_sql})",
            "min_text": f"min({column_sql})" if is_string else "string(NULL)",
            "max_text": f"max({column_sql})" if is_string else "string(NULL)",
        }
        if infer_types:
            widest_type_index = f"coalesce(max(_kinds[{i}]), {len(INFERRED_TYPES) - 1})"
            metrics[field.name][
                "inferred_type"
            ] = f"array({sql_string_list(INFERRED_TYPES)})[{widest_type_index}]"
    stats_df = aggregate_per_column(df.withColumns(parsed_columns), metrics)
    rows = [row.asDict() for row in stats_df.collect()]
    _recompute_extreme_moments(df, rows)
    return create_small_df(
        df.sparkSession, [row.values() for row in rows], stats_df.schema.toDDL()
    )


def _recompute_extreme_moments(df: DataFrame, column_stats: Sequence[dict]) -> None:
    extreme_stats = [
        row
        for row in column_stats
        if moments.is_extreme(max(row["max_number"] or 0, -(row["min_number"] or 0)))
    ]
    if not extreme_stats:
        return
    numeric_cols = [
        parse_finite_number(df, row["column_name"]) for row in extreme_stats
    ]
    recomputed_df = df.agg(
        *[F.array(moments.mean(col), moments.stddev(col)) for col in numeric_cols]
    )
    for row, mean_and_stddev in zip(extreme_stats, recomputed_df.first()):
        row["mean"], row["stddev"] = mean_and_stddev


def match_dictionary(df: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Compare a table's columns against a data dictionary of column_name and question_text.

    Each column's status is 'documented', 'undocumented' or 'absent' from the table. Columns in the
    table also get their position, data type and response rate.
    """
    string_columns = text_columns(df)
    answers_df = df.withColumns(
        {name: null_if_missing(name) for name in string_columns}
    )
    metrics = {
        name: {
            "column_no": str(position),
            "data_type": text_literal(data_type),
            "n_answered": f"count({quoted(name)})",
            "n_rows": "count(*)",
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    documented_df = data_dictionary.withColumn("is_documented", F.lit(True))
    status = (
        F.when(F.col("column_no").isNull(), "absent")
        .when(F.col("is_documented"), "documented")
        .otherwise("undocumented")
    )
    return (
        aggregate_per_column(answers_df, metrics)
        .join(documented_df, "column_name", "full")
        .select(
            "column_name",
            status.alias("status"),
            "column_no",
            "data_type",
            "question_text",
            "n_answered",
            F.when(status != "absent", percent("n_answered", "n_rows")).alias(
                "answered_pct"
            ),
        )
    )


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Return the n most frequent values with `place` and `n_rows`. Ties go to the smallest."""
    counts = df.groupBy(named(column)).agg(F.count("*").alias("n_rows"))
    top_counts = counts.orderBy(F.desc("n_rows"), named(column)).limit(n)
    entry = F.struct((-F.col("n_rows")).alias("lack"), named(column).alias("value"))
    return (
        top_counts.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("at", "entry"))
        .selectExpr(
            "at + 1 AS place",
            f"entry.value AS {quoted(column)}",
            "-entry.lack AS n_rows",
        )
    )


def top_answers(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Return each column's n most frequent answers and their share of its non-missing values."""
    counts = count_answers(df, columns)
    # One row per column. Both branches read the same shuffle, so the table is scanned once.
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_answered"))
    return (
        top_n_per_group(counts, ["column_name"], [F.desc("n_rows"), "answer"], n)
        .join(F.broadcast(totals), "column_name")
        .selectExpr(
            "column_name", "place", "answer", "n_rows", "n_rows / n_answered AS share"
        )
    )


def compare_distributions(
    first_df: DataFrame,
    second_df: DataFrame,
    columns: Sequence[str],
    labels: tuple[str, str] = ("first", "second"),
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Return each table's `<label>_rows` and `<label>_share` for every answer found in either.

    Shares are relative to the column's non-missing values.
    """
    first_label, second_label = labels
    unpivoted_dfs = [
        unpivot_columns(df, columns).withColumn("is_first", F.lit(is_first))
        for df, is_first in ((first_df, True), (second_df, False))
    ]
    counts = checkpoint(
        unpivoted_dfs[0]
        .union(unpivoted_dfs[1])
        .filter(~is_missing("answer", tokens))
        .groupBy("column_name", "answer")
        .agg(
            F.count_if("is_first").alias(f"{first_label}_rows"),
            F.count_if(~F.col("is_first")).alias(f"{second_label}_rows"),
        )
    )
    # The totals have one row per column, so they are safe to broadcast.
    totals = counts.groupBy("column_name").agg(
        *[F.sum(f"{label}_rows").alias(f"{label}_total") for label in labels]
    )
    return counts.join(F.broadcast(totals), "column_name").select(
        *counts.columns,
        *[
            share(f"{label}_rows", f"{label}_total").alias(f"{label}_share")
            for label in labels
        ],
    )


def with_total_variation_distance(
    shares_df: DataFrame, labels: tuple[str, str]
) -> DataFrame:
    """Add each column's total variation distance to a result of `compare_distributions`.

    `column_distance` is 0 if the two distributions are equal, and 1 if they don't overlap.
    """
    first_share, second_share = (F.col(f"{label}_share") for label in labels)
    distance = (F.sum(F.abs(first_share - second_share)) / 2).alias("column_distance")
    column_distances = shares_df.groupBy("column_name").agg(distance)
    return shares_df.join(F.broadcast(column_distances), "column_name")
