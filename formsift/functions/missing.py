"""Column expressions for detecting and replacing missing values."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsift.functions.sql import quoted, sql_string_list, text_literal

# Tokens that cleaning treats as missing, after trimming spaces and lower-casing.
MISSING_TOKENS = ("", "na")

# Common non-response placeholders, used for profiling.
NO_ANSWER_TOKENS = (
    "",
    "na",
    "n/a",
    "nan",
    "null",
    "-",
    "--",
    "none",
    "unknown",
    "rather not say",
    "0",
)


def _missing_sql(column: str, tokens: Sequence[str]) -> str:
    cell = quoted(column)
    if not tokens:
        return f"({cell} IS NULL)"
    text = f"trim(CAST({cell} AS STRING))"
    max_length = max(map(len, tokens))
    if max_length <= 2:
        # Short tokens have few case variants, so matching them is cheaper than lower-casing cells.
        case_variants = {
            "".join(chars)
            for token in tokens
            for chars in product(*zip(token.lower(), token.upper()))
        }
        return (
            f"({cell} IS NULL OR {text} IN ({sql_string_list(sorted(case_variants))}))"
        )
    lowered = sql_string_list(token.lower() for token in tokens)
    return f"({cell} IS NULL OR (length({text}) <= {max_length} AND lower({text}) IN ({lowered})))"


def is_missing(column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether a cell is null or matches a token, ignoring case and surrounding spaces.

    Never returns null. Tabs and non-breaking spaces aren't trimmed. Numbers are compared as
    strings.
    """
    return F.expr(_missing_sql(column, tokens))


def any_missing(
    columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Check whether a row has a missing value in any of the given columns."""
    return F.expr(
        " OR ".join(_missing_sql(column, tokens) for column in columns) or "false"
    )


def count_missing(
    columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Count a row's missing values across the given columns."""
    return F.expr(
        " + ".join(f"int({_missing_sql(column, tokens)})" for column in columns) or "0"
    )


def fill_if_missing(
    column: str, fill: str | None, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing values with `fill`, leaving other values unchanged and untrimmed."""
    replacement = "NULL" if fill is None else text_literal(fill)
    return F.expr(
        f"IF({_missing_sql(column, tokens)}, {replacement}, {quoted(column)})"
    )


def null_if_missing(column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing values with null, leaving other values unchanged and untrimmed."""
    return fill_if_missing(column, None, tokens)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or '' if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
