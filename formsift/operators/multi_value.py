"""Split, validate, standardize and rank the items in multi-value answers."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout, all_pieces, split_distinct_items
from formsift.functions.missing import is_missing
from formsift.functions.sql import (
    prevent_filter_pushdown,
    named,
    quoted,
    sql_string_list,
)
from formsift.operators.columns import unpivot_columns
from formsift.operators.cooccurrence import CrosstabSpec, count_item_pairs
from formsift.operators.duplicates import repeated_keys
from formsift.operators.lookups import split_by_match

OVERALL_SCOPE = "(all)"


def _is_choice(form: Form, columns: Sequence[str], value_column: str) -> Column:
    """Check if an unpivoted row's value is a choice for its column_name, using one hash lookup."""
    choice_keys = [
        f"{column};{choice}" for column in columns for choice in form.choices(column)
    ]
    return F.expr(
        f"concat(column_name, ';', {quoted(value_column)}) IN ({sql_string_list(choice_keys or [''])})"
    )


def split_items(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct key, column_name and trimmed, non-missing item.

    Duplicates across rows can only come from duplicate keys, so only items with a duplicate or
    null key are deduplicated.
    """

    def explode_items(source_df: DataFrame) -> DataFrame:
        items = unpivot_columns(source_df, columns, [key]).withColumn(
            "item", F.explode(split_distinct_items("answer"))
        )
        return items.filter(~is_missing("item")).select(
            named(key), "column_name", "item"
        )

    answers_df = df.select(*map(named, [key, *columns]))
    has_key = named(key).isNotNull()
    duplicate_df, unique_df = split_by_match(
        answers_df.filter(has_key), repeated_keys(answers_df, key).by(key)
    )
    items_to_deduplicate = explode_items(
        duplicate_df.union(answers_df.filter(~has_key))
    )
    return explode_items(unique_df).union(items_to_deduplicate.distinct())


def count_unlisted_items(
    df: DataFrame,
    form: Form,
    key: str,
    columns: Sequence[str],
    multi_value_columns: Sequence[str],
) -> DataFrame:
    """Count the rows containing each non-missing item that is not a choice for its column.

    Only `multi_value_columns` are split. `first_key` is the smallest key among the matching rows,
    provided as an example to investigate.
    """
    is_multi = F.col("column_name").isin(*multi_value_columns)
    items = F.when(is_multi, all_pieces("answer")).otherwise(F.array(F.trim("answer")))
    return (
        unpivot_columns(df, columns, [key])
        .select(
            named(key), "column_name", prevent_filter_pushdown(items).alias("parts")
        )
        .select("*", F.posexplode("parts").alias("at", "answer"))
        .filter(~is_missing("answer") & ~_is_choice(form, columns, "answer"))
        # Deduplicate within each cell after filtering, so only the few unlisted items are checked.
        .filter("array_position(parts, answer) = at + 1")
        .groupBy("column_name", "answer")
        .agg(F.count("*").alias("n_rows"), F.min(named(key)).alias("first_key"))
    )


def standardize(
    df: DataFrame,
    form: Form,
    columns: Sequence[str],
    multi_value_columns: Sequence[str],
) -> DataFrame:
    """Normalize answers to the form's spelling and order, dropping items that match no choice.

    Matching ignores padding, case and Unicode composition. Spark has no Unicode normalization, so
    this uses an Arrow UDF, which normalizes each distinct item once per batch.
    """
    udfs = {
        name: _make_standardizer(form.choices(name), name in multi_value_columns)
        for name in columns
    }
    return df.withColumns({name: udf(named(name)) for name, udf in udfs.items()})


def _make_standardizer(
    choices: Sequence[str], is_multi: bool
) -> Callable[[Column], Column]:
    def normalize_text(text: str) -> str:
        return unicodedata.normalize("NFC", text.strip(" \t\N{NO-BREAK SPACE}")).lower()

    index_by_choice = {
        normalize_text(choice): i for i, choice in reversed(list(enumerate(choices)))
    }
    stride = max(len(choices), 1)

    @F.arrow_udf("string")
    def standardize_batch(answers: pa.Array) -> pa.Array:
        items = answers.fill_null("")
        row_indices = np.arange(len(answers))
        if is_multi:
            item_lists = pc.split_pattern(items, ";")
            items = item_lists.flatten()
            row_indices = pc.list_parent_indices(item_lists).to_numpy()
        encoded = items.dictionary_encode()
        index_by_code = [
            index_by_choice.get(normalize_text(text), -1)
            for text in encoded.dictionary.to_pylist()
        ]
        choice_indices = np.array(index_by_code, dtype=np.int64)[
            encoded.indices.to_numpy()
        ]
        # Encode each (row, choice) match as one integer, so np.unique deduplicates and sorts them.
        matches = np.unique(
            (row_indices * stride + choice_indices)[choice_indices >= 0]
        )
        offsets = np.searchsorted(matches, np.arange(len(answers) + 1) * stride)
        canonical_items = pa.array(choices, pa.string()).take(matches % stride)
        is_empty = pa.array(np.diff(offsets) == 0)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, canonical_items, mask=is_empty), ";"
        )

    return standardize_batch


def rank_items(
    df: DataFrame, form: Form, columns: Sequence[str], scope_column: str
) -> DataFrame:
    """Rank the items of multi-value columns overall and within each choice of `scope_column`.

    Shares are relative to the rows with at least one item in the column. Ties get the same rank.
    """
    # No row belongs to OVERALL_SCOPE. Its counts come from the crosstabs' marginal totals.
    scope_layout = ItemLayout.of([OVERALL_SCOPE, *form.choices(scope_column)])
    layouts = {column: form.layout(column) for column in columns}
    item_sets_df = df.select(
        form.choice(scope_column, scope_layout).alias("_scope"),
        *[form.items(column).alias(column) for column in columns],
    )
    crosstabs = {
        column: CrosstabSpec(
            "_scope", scope_layout, column, layout, layout.size(column) > 0
        )
        for column, layout in layouts.items()
    }
    is_overall = F.col("left_item") == OVERALL_SCOPE
    n_selected = F.when(is_overall, F.col("n_right")).otherwise(F.col("n_both"))
    n_answered = F.when(is_overall, F.col("n_rows")).otherwise(F.col("n_left"))
    # Each window partition has at most one row per choice of a question.
    rank_window = Window.partitionBy("scope_name", "column_name").orderBy(
        F.desc("n_rows")
    )
    return (
        count_item_pairs(item_sets_df, crosstabs)
        .filter(n_selected > 0)
        .select(
            F.col("left_item").alias("scope_name"),
            F.col("crossing").alias("column_name"),
            F.col("right_item").alias("item"),
            n_selected.alias("n_rows"),
            (n_selected / n_answered).alias("share"),
        )
        .withColumn("place", F.rank().over(rank_window))
    )
