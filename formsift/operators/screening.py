"""Quality checks for detecting careless survey responses."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.form import Form
from formsift.functions.items import split_distinct_items
from formsift.functions.missing import count_missing
from formsift.functions.numbers import parse_positive_number
from formsift.functions.sql import constant, named
from formsift.operators.ranking import histogram, medians
from formsift.sources.storage import checkpoint


def ticks_everything(
    form: Form, columns: Sequence[str], min_choices: int = 5
) -> Column:
    """Check whether a row selects every choice of any question with at least `min_choices`."""

    def has_all_choices(column: str) -> Column:
        choices = form.choices(column)
        # Check the length first, so only the few values that are long enough need to be split.
        is_long_enough = F.octet_length(named(column)) >= len(
            ";".join(choices).encode()
        )
        valid_choices = constant(choices, "array<string>")
        n_selected = F.size(
            F.filter(
                split_distinct_items(column),
                lambda item: F.array_contains(valid_choices, item),
            )
        )
        return is_long_enough & (n_selected == len(choices))

    conditions = [
        has_all_choices(column)
        for column in columns
        if len(form.choices(column)) >= min_choices
    ]
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def with_median_completion_time(
    df: DataFrame,
    questions: Sequence[str],
    minutes_column: str,
    *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols`, n_answered, `minutes` as a positive number, and `usual_minutes`.

    `usual_minutes` is the exact median completion time of responses with the same number of
    answers, so early break-offs aren't mistaken for speeding.
    """
    n_answered = (len(questions) - count_missing(questions)).alias("n_answered")
    durations_df = checkpoint(
        df.select(
            *passthrough_cols,
            n_answered,
            parse_positive_number(df, minutes_column).alias("minutes")
        )
    )
    # There is at most one median per value of n_answered, so this is safe to broadcast.
    medians_df = medians(
        histogram(durations_df, ["n_answered"], "minutes"), ["n_answered"]
    )
    joined = durations_df.join(F.broadcast(medians_df), "n_answered", "left")
    return joined.withColumnRenamed("median", "usual_minutes")
