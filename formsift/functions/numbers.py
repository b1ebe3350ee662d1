"""Numeric parsing for dirty strings, and ratios that handle division by zero.

A plain cast raises on malformed input in ANSI mode, and `try_cast` is too permissive: it accepts
'NaN', 'Infinity', '5d' and hexadecimal. Strings are therefore validated with a regex first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formsift.functions.sql import quoted, sql_string_list

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"

# String representations of non-finite doubles.
_NON_FINITE_LITERALS = (
    "NaN",
    "Inf",
    "+Inf",
    "-Inf",
    "Infinity",
    "+Infinity",
    "-Infinity",
)

# Types that can be inferred from a string, narrowest first, mapped to their SQL types.
INFERRED_TYPES = {"integer": "bigint", "double": "double", "string": "string"}


def _numeric_match_sql(cell: str, pattern: str) -> str:
    # Numbers sort before ':' and have no inner spaces, so most non-numeric text skips the regex.
    return f"{cell} < ':' AND NOT contains(trim({cell}), ' ') AND {cell} RLIKE r'{pattern}'"


def _finite_sql(cell: str, is_text: bool, above: str = "double('-inf')") -> str:
    number = f"try_cast({cell} AS DOUBLE)"
    finite = f"IF({number} > {above} AND {number} < double('inf'), {number}, NULL)"
    return (
        f"IF({_numeric_match_sql(cell, _DECIMAL_PATTERN)}, {finite}, NULL)"
        if is_text
        else finite
    )


def _integer_sql(cell: str, data_type: str) -> str:
    return f"IF({_numeric_match_sql(cell, _INTEGER_PATTERN)}, try_cast({cell} AS {data_type}), NULL)"


def _is_text(df: DataFrame, column: str) -> bool:
    return not isinstance(df.schema[column].dataType, NumericType)


def parse_finite_number(df: DataFrame, column: str) -> Column:
    """Parse a string or numeric column as a finite double, returning null for invalid values.

    Strings may include a sign, an exponent and surrounding spaces.
    """
    return F.expr(_finite_sql(quoted(column), _is_text(df, column)))


def parse_positive_number(df: DataFrame, column: str) -> Column:
    """Parse like `parse_finite_number`, but also return null for zero and negative values."""
    return F.expr(_finite_sql(quoted(column), _is_text(df, column), above="0"))


def parse_integer(column: str, data_type: str = "BIGINT") -> Column:
    """Parse a string column as the given integer type; null if malformed or out of range."""
    return F.expr(_integer_sql(quoted(column), data_type))


def _transform_cells(columns: Sequence[str], sql: str) -> Column:
    # Inlining the parser per column would make the generated method too large to JIT-compile.
    cells = f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<STRING>)"
    return F.expr(f"transform({cells}, cell -> {sql})")


def parse_finite_numbers(columns: Sequence[str]) -> Column:
    """Parse each string column like `parse_finite_number` and return the results as an array."""
    return _transform_cells(columns, _finite_sql("cell", is_text=True))


def infer_cell_types(columns: Sequence[str]) -> Column:
    """Infer the narrowest type of each string cell.

    Returns an array of indexes into `INFERRED_TYPES`, with null for null cells.
    """
    is_double = f"{_numeric_match_sql('cell', _DECIMAL_PATTERN)} OR trim(cell) IN ({sql_string_list(_NON_FINITE_LITERALS)})"
    type_index = f"""CASE WHEN {_integer_sql("cell", "BIGINT")} IS NOT NULL THEN 0
                    WHEN {is_double} THEN 1
                    WHEN cell IS NOT NULL THEN 2 END"""
    return _transform_cells(columns, type_index)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`, or 0 if the denominator is 0."""
    return share(F.try_multiply(F.lit(100.0), numerator), denominator)
