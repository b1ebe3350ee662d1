"""Helpers for building Spark SQL expression strings.

A wide table needs hundreds of expression nodes. Each node built with the Column API costs several
JVM calls, while an entire `F.expr` costs one. The builders in this package therefore take column
names and generate SQL strings.
"""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for SQL. CSV headers may contain dots, spaces and `${...}`."""
    identifier = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({text_literal(identifier)})" if "${" in name else identifier


def text_literal(value: str) -> str:
    """Build a SQL string literal, escaping `$` to prevent Spark's `${...}` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(map(text_literal, values))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains special characters."""
    return F.expr(quoted(name))


def constant(value: Any, data_type: str) -> Column:
    """Build one literal from a nested list or dict. Catalyst constant-folds the JSON parsing."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap an expression so that a downstream filter doesn't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression into it, but
    can't do so for generator output. Use this at the top level of a `select`.
    """
    return F.explode(F.array(column))
