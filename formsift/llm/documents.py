"""Document keys, and helpers for joining operator results back to their input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.functions.sql import named

# The columns that identify a document. Sorting by them puts the earliest document first.
DOC_KEY = ["rank", "text_hash"]
_MAX_RANK = 2**63 - 1


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(named(column).cast("string"), F.lit("")).alias("text")


def rank() -> Column:
    """Return the document id as a sort key, with null ids sorting last."""
    return F.coalesce(doc_id(), F.lit(_MAX_RANK)).alias("rank")


def key_columns() -> list[Column]:
    """Return the column expressions for DOC_KEY."""
    return [rank(), F.xxhash64(text_or_empty()).alias("text_hash")]


def fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing the document id. A null id gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def document_struct(docs: DataFrame) -> Column:
    """Nest all columns in a `document` struct to avoid column name collisions."""
    return F.struct(*map(named, docs.columns)).alias("document")


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Select the DOC_KEY columns and the `document` struct."""
    return docs.select(*key_columns(), document_struct(docs))


def join_results_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the nested documents with their results on DOC_KEY.

    Both sides are plain shuffles, so adaptive execution can split partitions skewed by duplicates.
    """
    return nest_with_key(docs).join(results, DOC_KEY, "left")


def unnest_document(df: DataFrame, result: Column) -> DataFrame:
    """Flatten `document`, adding or replacing columns with the fields of the `result` struct."""
    return _merged(df.select("document", result.alias("result")))


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the `result` struct as columns, replacing any with the same name."""
    return _merged(docs.select(document_struct(docs), result.alias("result")))


def rewrite_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace `text` with the operator's output text, discarding its other result columns."""
    metadata = document_struct(docs).withField("text", F.lit("")).alias("document")
    return unnest_document(
        operator(docs.select("doc_id", "text", metadata)), F.struct("text")
    )


def _merged(nested_df: DataFrame) -> DataFrame:
    columns = {}
    for struct in nested_df.schema:
        for name in struct.dataType.names:
            columns[name.lower()] = F.col(struct.name)[name].alias(name)
    return nested_df.select(*columns.values())
