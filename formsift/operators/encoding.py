"""Feature encoding for answers: category codes, one-hot vectors and multi-hot vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.functions.missing import is_missing
from formsift.functions.sql import named
from formsift.operators.columns import count_answers
from formsift.operators.lookups import (
    SizedTable,
    join_lookups,
    checkpoint_with_stats,
    size_agg,
)
from formsift.operators.ranking import with_running_totals
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's answers from 0 by descending frequency, with ties in code point order.

    Returns column_name, answer, n_rows and code. Supports columns of any cardinality.
    """
    counts = checkpoint_with_stats(count_answers(df, columns))
    ranked = with_running_totals(
        counts, ["column_name"], [F.desc("n_rows"), "answer"], F.lit(1)
    )
    return ranked.selectExpr("column_name", "answer", "n_rows", "weight_before AS code")


@dataclass(frozen=True)
class CategoryEncoder:
    """Applies the category codes from `index_categories` to any DataFrame."""

    codes: Mapping[str, SizedTable]

    @classmethod
    def from_index(cls, index: DataFrame, columns: Sequence[str]) -> "CategoryEncoder":
        """Load a stored index, sizing each column's lookup separately as sizes vary widely."""
        name_col = F.col("column_name")
        stats = (
            index.filter(name_col.isin(*columns))
            .groupBy(name_col)
            .agg(F.count("*"), size_agg(index))
        )
        sizes = {column: size for column, *size in stats.collect()}
        codes = {}
        for column in columns:
            lookup_df = index.filter(name_col == column).select("answer", "code")
            n_rows, n_bytes = sizes.get(column, (0, 0))
            codes[column] = SizedTable(
                lookup_df.toDF(column, f"{column}_code"), n_rows, n_bytes
            )
        return cls(codes)

    def unseen_code(self, column: str) -> int:
        """Return the code for unseen answers: the highest indexed code plus one."""
        return self.codes[column].n_rows

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `<column>_code` for each column. It is null where the answer is missing."""
        joined = join_lookups(
            df, *[codes.by(column) for column, codes in self.codes.items()]
        )
        return joined.withColumns(
            {
                f"{column}_code": F.when(
                    ~is_missing(column),
                    F.coalesce(
                        named(f"{column}_code"), F.lit(self.unseen_code(column))
                    ),
                )
                for column in self.codes
            }
        )


def one_hot(
    df: DataFrame, form: Form, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """One-hot encode the columns, with one slot for each choice listed in the form.

    Returns the vectors (key, n_slots, hot_slots) and the layout (slot, column_name, choice). The
    layout depends only on the form, so it is the same for every batch of responses.
    """
    slots = [(column, choice) for column in columns for choice in form.choices(column)]
    layout_df = create_small_df(
        df.sparkSession,
        [(slot, *entry) for slot, entry in enumerate(slots)],
        "slot int, column_name string, choice string",
    )
    offsets = accumulate((len(form.choices(column)) for column in columns), initial=0)
    indices = F.array(
        *[form.position(column, offset) for column, offset in zip(columns, offsets)]
    )
    return (
        _select_sparse_vectors(df, key, len(slots), F.array_compact(indices)),
        layout_df,
    )


def union_sets_by_key(
    df: DataFrame, key: str, **item_sets: tuple[Column, ItemLayout]
) -> DataFrame:
    """Return one row per key, with the union of each named item set across that key's rows."""
    packed = df.select(
        named(key), *[items.alias(name) for name, (items, _) in item_sets.items()]
    )
    return packed.groupBy(named(key)).agg(
        *[layout.union_agg(name).alias(name) for name, (_, layout) in item_sets.items()]
    )


def multi_hot(
    df: DataFrame, key: str, items: Column, layout: ItemLayout
) -> tuple[DataFrame, DataFrame]:
    """Multi-hot encode each key's items. Observed items get slots in descending n_keys order.

    Returns the vectors (key, n_slots, hot_slots) and the layout (slot, item, n_keys).
    """
    items_by_key = checkpoint(union_sets_by_key(df, key, items=(items, layout)))
    counts = dict(
        zip(layout.names, items_by_key.agg(layout.counts_agg("items")).first()[0])
    )
    vocabulary = sorted(
        (name for name in counts if counts[name]), key=lambda x: (-counts[x], x)
    )
    slots = {name: slot for slot, name in enumerate(vocabulary)}
    layout_df = create_small_df(
        df.sparkSession,
        [(slot, name, counts[name]) for name, slot in slots.items()],
        "slot int, item string, n_keys bigint",
    )
    indices = F.sort_array(
        layout.members("items", [slots.get(name) for name in layout.names], "int")
    )
    return (
        _select_sparse_vectors(items_by_key, key, len(vocabulary), indices),
        layout_df,
    )


def _select_sparse_vectors(
    df: DataFrame, key: str, n_slots: int, indices: Column
) -> DataFrame:
    return df.select(
        named(key), F.lit(n_slots).alias("n_slots"), indices.alias("hot_slots")
    )


def min_max_scale(column: str, least: float | None, greatest: float | None) -> Column:
    """Scale a column from [least, greatest] to [0, 1], or to 0 if the bounds are equal."""
    if least == greatest:
        return named(column) * 0.0
    return (named(column) - least) / (greatest - least)
