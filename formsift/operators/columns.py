"""Column selection and reshaping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from formsift.functions.missing import MISSING_TOKENS, is_missing
from formsift.functions.sql import constant, named, quoted
from formsift.reporting import report


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, in the requested order, and log those that don't.

    Exports often capitalise their headers, so this falls back to a case-insensitive match. The
    matched column is renamed to the requested spelling.
    """
    available = df.columns
    name_lookup = {name.lower(): name for name in available} | {
        name: name for name in available
    }
    source_names = {
        name: name_lookup.get(name) or name_lookup.get(name.lower()) for name in columns
    }
    selected = [name for name in columns if source_names[name]]
    report(
        "Kept columns: %s; absent: %s",
        selected,
        [name for name in columns if name not in selected],
    )
    return df.selectExpr(
        *[f"{quoted(source_names[name])} AS {quoted(name)}" for name in selected]
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: `id_columns`, column_name, and the value as a string in `answer`.

    A single aggregation over this format covers any number of columns in one scan.
    """
    if not columns:
        return unpivot_columns(
            df.limit(0).withColumn("_none", F.lit(None)), ["_none"], id_columns
        )
    cast_exprs = [f"CAST({name} AS STRING) AS {name}" for name in map(quoted, columns)]
    strings_df = df.selectExpr(*map(quoted, id_columns), *cast_exprs)
    return strings_df.unpivot(
        [named(name) for name in id_columns], None, "column_name", "answer"
    )


def count_answers(
    df: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Return column_name, answer and n_rows for each non-missing value, without splitting it."""
    answers_df = unpivot_columns(df, columns).filter(
        ~is_missing("answer", missing_tokens)
    )
    return answers_df.groupBy("column_name", "answer").agg(F.count("*").alias("n_rows"))


def column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one column_name row per column, so reports stay complete when the input is empty."""
    names = F.explode(constant(list(columns), "array<string>"))
    return spark.range(0, 1, 1, 1).select(names.alias("column_name"))
