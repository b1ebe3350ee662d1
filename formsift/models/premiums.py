"""Estimate the salary premium associated with each item among comparable respondents.

Log salary is modelled as a fixed effect per stratum plus a ridge coefficient per item. Subtracting
the between-strata cross products from the overall ones eliminates the fixed effects from the normal
equations. Spark aggregates both, so the driver collects one array whose size depends only on the form.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import prevent_filter_pushdown, named
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df


def salary_premiums(
    df: DataFrame,
    form: Form,
    salary: str,
    strata: Sequence[str],
    items: Column,
    layout: ItemLayout,
    reg_param: float = 1.0,
) -> DataFrame:
    """Return n_rows and the salary ratios raw_ratio and adjusted_ratio for each observed item.

    Only rows with a valid salary, listed answers to all `strata`, and at least one item are used.
    The raw ratio compares geometric mean salaries with and without the item, and is null if every
    row has it. The adjusted ratio controls for the strata and the other items.
    """
    strata_columns = [form.position(name).alias(name) for name in strata]
    valid_df = checkpoint(
        df.select(
            *strata_columns,
            F.log(parse_positive_number(df, salary)).alias("pay"),
            items.alias("items")
        )
        .dropna(subset=[*strata, "pay"])
        .withColumn("items", prevent_filter_pushdown(F.col("items")))
        .filter(layout.size("items") > 0)
    )
    sums = F.concat(layout.counts_agg("items"), F.array(F.sum("pay"), F.count("*")))
    strata_df = (
        valid_df.groupBy(*map(named, strata)).agg(sums.alias("sums")).select("sums")
    )
    unpack = layout.unpacker()
    n_items = len(layout.names)

    def vectorize_rows(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [unpack(batch["items"]), batch["pay"], np.ones(len(batch))]
        )

    def vectorize_strata(batch: pa.RecordBatch) -> np.ndarray:
        totals = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
        return totals / np.sqrt(totals[:, -1:])

    partial_sums = _sum_outer_products(valid_df, vectorize_rows, 0).union(
        _sum_outer_products(strata_df, vectorize_strata, 1)
    )
    matrix_id, cell, total = (
        partial_sums.groupBy("matrix", "cell").sum("total").toArrow().columns
    )
    products = np.zeros((2, (n_items + 2) ** 2))
    products[matrix_id.to_numpy(), cell.to_numpy()] = total.to_numpy()
    overall, between = products.reshape(2, n_items + 2, n_items + 2)

    within = (overall - between)[:n_items]
    effects = np.linalg.solve(
        within[:, :n_items] + reg_param * np.eye(n_items), within[:, n_items]
    )
    total_log_sum, n_total = overall[-1, -2:]
    results = []
    for name, (log_sum, n_rows), effect in zip(layout.names, overall[:, -2:], effects):
        if n_rows:
            log_ratio = (
                log_sum / n_rows - (total_log_sum - log_sum) / (n_total - n_rows)
                if n_rows < n_total
                else None
            )
            results.append((name, round(n_rows), log_ratio, effect))
    schema = "item string, n_rows bigint, lead double, effect double"
    return create_small_df(df.sparkSession, results, schema).selectExpr(
        "item", "n_rows", "exp(lead) AS raw_ratio", "exp(effect) AS adjusted_ratio"
    )


def _sum_outer_products(
    df: DataFrame, vectorize: Callable[[pa.RecordBatch], np.ndarray], matrix_id: int
) -> DataFrame:
    """Sum the outer products within each partition and return the non-zero cells."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum((v.T @ v for v in map(vectorize, filter(len, batches))), 0.0)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    return df.mapInArrow(aggregate_partition, "cell bigint, total double").withColumn(
        "matrix", F.lit(matrix_id)
    )
