"""Contingency tables and measures of association between answers.

Except in `compare_item_shares`, only answers listed on the form are counted. After the first
aggregation, table sizes are bounded by the form's choices, which also bounds every window here.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import ItemLayout, split_distinct_items
from formsift.functions.missing import NO_ANSWER_TOKENS
from formsift.functions.sql import named
from formsift.operators.columns import unpivot_columns
from formsift.operators.cooccurrence import CrosstabSpec, count_item_pairs
from formsift.operators.ranking import histogram, medians, moments_agg
from formsift.sources.storage import checkpoint
from formsift.sources.tables import create_small_df

# The other three cells of a 2 x 2 contingency table, given n_both, n_left, n_right and n_rows.
LEFT_ONLY = "(n_left - n_both)"
RIGHT_ONLY = "(n_right - n_both)"
NEITHER = "(n_rows - n_left - n_right + n_both)"


def phi() -> Column:
    """Return the phi coefficient of a 2 x 2 table, or null if either indicator is constant."""
    covariance = f"double(n_both) * {NEITHER} - double({LEFT_ONLY}) * {RIGHT_ONLY}"
    variance_product = (
        "double(n_left) * (n_rows - n_left) * n_right * (n_rows - n_right)"
    )
    return F.expr(f"try_divide({covariance}, sqrt({variance_product}))")


def two_proportion_z_score() -> Column:
    """Return the z-score comparing the right indicator's rate with and without the left one."""
    return phi() * F.sqrt("n_rows")


def mutual_information() -> Column:
    """Return the mutual information, in bits, of the two indicators of a 2 x 2 table."""
    cells = [
        ("n_both", "n_left", "n_right"),
        (LEFT_ONLY, "n_left", "n_rows - n_right"),
        (RIGHT_ONLY, "n_rows - n_left", "n_right"),
        (NEITHER, "n_rows - n_left", "n_rows - n_right"),
    ]
    terms = [
        f"IF({cell} > 0, {cell} / n_rows * log2(({cell} / ({left})) / (({right}) / n_rows)), 0)"
        for cell, left, right in cells
    ]
    return F.expr(" + ".join(terms))


def _answer_item_tables(
    df: DataFrame, layout: ItemLayout, strata: Sequence[str]
) -> DataFrame:
    """Build a 2 x 2 table per stratum for each `answer` (left) and item in `items` (right).

    Rows with a null answer, a null stratum or no items are excluded.
    """
    counts_df = (
        df.dropna(subset=[*strata, "answer"])
        .groupBy(*strata, "answer")
        .agg(
            F.count_if(layout.size("items") > 0).alias("n_left"),
            layout.counts_agg("items").alias("counts"),
        )
        .filter("n_left > 0")
        .select(
            *strata, "answer", "n_left", F.posexplode("counts").alias("slot", "n_both")
        )
        .withColumn("item", layout.name_of("slot"))
    )
    return _with_margins(counts_df, ["item", *strata])


def _with_margins(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the marginal totals n_right and n_rows, summed over answers with the same keys."""
    window = Window.partitionBy(*keys)
    return counts_df.withColumns(
        {
            "n_right": F.sum("n_both").over(window),
            "n_rows": F.sum("n_left").over(window),
        }
    )


def _build_contingency_tables(
    df: DataFrame,
    form: Form,
    column: str,
    items_column: str,
    strata: Sequence[str] = (),
) -> DataFrame:
    stratum_exprs = {
        f"stratum{i}": form.position(name) for i, name in enumerate(strata)
    }
    encoded_df = df.withColumns(
        {
            **stratum_exprs,
            "answer": form.listed(column),
            "items": form.items(items_column),
        }
    )
    return _answer_item_tables(
        encoded_df, form.layout(items_column), list(stratum_exprs)
    )


def crosstab(df: DataFrame, form: Form, column: str, items_column: str) -> DataFrame:
    """Cross-tabulate a single-choice and a multi-value question, including zero-count pairs."""
    contingency_df = _build_contingency_tables(df, form, column, items_column).filter(
        "n_right > 0"
    )
    return contingency_df.selectExpr(
        "answer",
        "item",
        "n_both",
        "n_both / n_left AS share_of_answer",
        "n_both / n_right AS share_of_item",
        "(n_both / n_left) / (n_right / n_rows) AS lift",
    )


def item_dependence(
    df: DataFrame, form: Form, columns: Sequence[str], items_column: str
) -> DataFrame:
    """Run Pearson's chi-square test of each single-choice column against each item's presence."""
    wide_df = df.select(
        form.items(items_column).alias("items"),
        *[form.listed(n).alias(n) for n in columns],
    )
    answers_df = unpivot_columns(wide_df, columns, ["items"])
    contingency_df = _answer_item_tables(
        answers_df, form.layout(items_column), ["column_name"]
    )
    # An answer's two cells deviate equally from their expected counts, so one term covers both.
    rate = "(n_right / n_rows)"
    complement = "((n_rows - n_right) / n_rows)"
    term = (
        f"try_divide(pow(n_both - n_left * {rate}, 2), n_left * {rate} * {complement})"
    )
    return (
        contingency_df.filter("n_right > 0")
        .groupBy("column_name", "item", "n_rows")
        .agg(
            F.expr(f"IF(count(*) > 1, sum({term}), NULL) AS chi_square"),
            F.expr("int(count(*) - 1) AS dof"),
        )
        .withColumn("cramers_v", F.expr("sqrt(chi_square / n_rows)"))
    )


def adjusted_odds(
    df: DataFrame, form: Form, column: str, items_column: str, strata: Sequence[str]
) -> DataFrame:
    """Compute crude and stratified (Mantel-Haenszel) odds ratios per observed answer-item pair."""
    concordant = f"double(n_both) * {NEITHER}"
    discordant = f"double({LEFT_ONLY}) * {RIGHT_ONLY}"
    pooled_df = (
        _build_contingency_tables(df, form, column, items_column, strata)
        .groupBy("answer", "item")
        .agg(
            F.sum("n_both").alias("n_both"),
            F.sum("n_left").alias("n_left"),
            F.expr(f"sum({concordant} / n_rows) AS agreeing"),
            F.expr(f"sum({discordant} / n_rows) AS opposing"),
        )
    )
    crude_expr = f"try_divide({concordant}, {discordant}) AS crude_odds"
    adjusted_expr = "try_divide(agreeing, opposing) AS adjusted_odds"
    return (
        _with_margins(pooled_df, ["item"])
        .filter("n_both > 0")
        .selectExpr("answer", "item", "n_both", crude_expr, adjusted_expr)
    )


def answer_diversity(
    df: DataFrame, form: Form, column: str, items_column: str
) -> DataFrame:
    """Measure the diversity of single-choice answers among the rows that contain each item."""
    return (
        _build_contingency_tables(df, form, column, items_column)
        .filter("n_both > 0")
        .groupBy("item")
        .agg(
            F.expr("sum(n_both) AS n_rows"),
            F.expr("int(count(*)) AS n_answers"),
            F.expr("min(struct(-n_both, answer)).answer AS top_answer"),
            F.expr("max(n_both / n_right) AS top_share"),
            F.expr("sum(n_both / n_right * log2(n_right / n_both)) AS entropy_bits"),
        )
    )


def event_rate_by_answer(
    df: DataFrame, form: Form, columns: Sequence[str], event: Column
) -> DataFrame:
    """Compute the event rate for each listed answer in the single-choice columns.

    Returns column_name, answer, n_rows, n_events, the event `rate`, the `other_rate` among the
    column's other listed answers, and the `zscore` of the difference.
    """
    wide_df = df.select(
        event.alias("_event"), *[form.listed(name).alias(name) for name in columns]
    )
    counts_df = (
        unpivot_columns(wide_df, columns, ["_event"])
        .filter("answer IS NOT NULL")
        .groupBy("column_name", "answer")
        .agg(F.count("*").alias("n_left"), F.count_if("_event").alias("n_both"))
    )
    return _with_margins(counts_df, ["column_name"]).select(
        "column_name",
        "answer",
        F.expr("n_left AS n_rows"),
        F.expr("n_both AS n_events"),
        F.expr("n_both / n_left AS rate"),
        F.expr(f"try_divide({RIGHT_ONLY}, n_rows - n_left) AS other_rate"),
        two_proportion_z_score().alias("zscore"),
    )


def compare_item_shares(
    earlier_df: DataFrame, later_df: DataFrame, form: Form, columns: Sequence[str]
) -> DataFrame:
    """Compare the share of each item in the multi-value columns between two DataFrames.

    Counts every trimmed item except no-answer tokens, including retired choices and write-ins.
    Returns column_name, item, is_listed (on the form), earlier_rows, later_rows, earlier_share,
    later_share and the `zscore` of the increase. Shares are relative to the rows that have at
    least one item in the column.
    """

    def parse_items(column: str) -> Column:
        excluded_tokens = sorted(
            set(NO_ANSWER_TOKENS) - {choice.lower() for choice in form.choices(column)}
        )
        return F.filter(
            split_distinct_items(column),
            lambda item: ~F.lower(item).isin(excluded_tokens),
        ).alias(column)

    wave_dfs = [
        df.select(F.lit(is_later).alias("_is_later"), *map(parse_items, columns))
        for df, is_later in ((earlier_df, False), (later_df, True))
    ]
    # Append a null sentinel to each non-empty array; its count is the denominator of the shares.
    counts_df = checkpoint(
        wave_dfs[0]
        .union(wave_dfs[1])
        .unpivot("_is_later", None, "column_name", "items")
        .selectExpr(
            "*", "explode(IF(size(items) > 0, array_append(items, NULL), NULL)) AS item"
        )
        .groupBy("column_name", "item")
        .agg(F.count_if("_is_later").alias("n_both"), F.count("*").alias("n_right"))
    )
    column_totals_df = counts_df.filter("item IS NULL").selectExpr(
        "column_name", "n_both AS n_left", "n_right AS n_rows"
    )
    contingency_df = counts_df.filter("item IS NOT NULL").join(
        F.broadcast(column_totals_df), "column_name"
    )
    is_listed_exprs = [
        F.when(F.col("column_name") == name, form.offers(name, "item"))
        for name in columns
    ]
    return contingency_df.select(
        "column_name",
        "item",
        F.coalesce(*is_listed_exprs, F.lit(False)).alias("is_listed"),
        F.expr(f"{RIGHT_ONLY} AS earlier_rows"),
        F.expr("n_both AS later_rows"),
        F.expr(f"try_divide({RIGHT_ONLY}, n_rows - n_left) AS earlier_share"),
        F.expr("try_divide(n_both, n_left) AS later_share"),
        two_proportion_z_score().alias("zscore"),
    )


def association_matrix(df: DataFrame, form: Form, columns: Sequence[str]) -> DataFrame:
    """Compute chi-square and Cramer's V for every pair of single-choice columns in one scan.

    Each pair uses only the rows that have listed answers in both columns.
    """
    layouts = {name: form.layout(name) for name in sorted(columns)}
    is_listed = {name: layout.size(name) > 0 for name, layout in layouts.items()}
    pairs = [(f"{a} x {b}", a, b) for a, b in combinations(layouts, 2)]
    crosstab_specs = {
        label: CrosstabSpec(a, layouts[a], b, layouts[b], is_listed[a] & is_listed[b])
        for label, a, b in pairs
    }
    answers_df = df.select(*[form.choice(name).alias(name) for name in layouts])
    expected = "(n_left * (n_right / n_rows))"
    chi_square_df = (
        count_item_pairs(answers_df, crosstab_specs)
        .filter("n_left > 0 AND n_right > 0")
        .groupBy("crossing", "n_rows")
        .agg(
            F.expr(f"sum(pow(n_both - {expected}, 2) / {expected}) AS statistic"),
            F.expr(
                "least(size(collect_set(left_item)), size(collect_set(right_item))) AS k"
            ),
        )
    )
    return (
        create_small_df(
            df.sparkSession, pairs, "crossing string, column_a string, column_b string"
        )
        .join(chi_square_df, "crossing", "left")
        .selectExpr(
            "column_a",
            "column_b",
            "coalesce(n_rows, 0) AS n_rows",
            "IF(k > 1, statistic, NULL) AS chi_square",
            "IF(k > 1, sqrt(statistic / n_rows / (k - 1)), NULL) AS cramers_v",
        )
    )


def summarize_by_item_and_answer(
    df: DataFrame, form: Form, numeric_column: str, items_column: str, column: str
) -> DataFrame:
    """Compute a numeric column's n_rows, mean, stddev and exact median per item and answer."""
    keys = ["item", "answer"]
    exploded_df = (
        df.select(
            named(items_column),
            form.listed(column).alias("answer"),
            named(numeric_column),
        )
        .withColumn("item", F.explode(split_distinct_items(items_column)))
        .filter(form.offers(items_column, "item") & F.col("answer").isNotNull())
    )
    value_counts = histogram(exploded_df, keys, numeric_column)
    # Safe to broadcast: there is at most one median per pair of the form's choices.
    return (
        value_counts.table.join(F.broadcast(medians(value_counts, keys)), keys)
        .groupBy(*keys)
        .agg(*moments_agg("median"), F.max("median").alias("median"))
    )
