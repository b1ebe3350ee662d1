"""Read input tables and write job outputs as Parquet."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formsift.form import Form
from formsift.functions.sql import quoted
from formsift.questionnaire import ANSWER_COLUMNS
from formsift.sources.storage import Files

_FEED_ANSWERS = (
    *ANSWER_COLUMNS,
    "languagewantednext",
    "databaseworkedwith",
    "platformworkedwith",
    "frameworkworkedwith",
)
FEED_SCHEMA = (
    "submission_id bigint, respondent bigint, submitted_at timestamp, received_at timestamp, "
    + ", ".join(f"{name} string" for name in _FEED_ANSWERS)
)
_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

# Tables with a fixed schema. Survey wave schemas vary and are inferred from their files.
_DECLARED_SCHEMAS = {
    "answer_choices": "choice_id bigint, column_name string, choice_no int, choice string",
    "raw_csv_lines": _LINES_SCHEMA,
    "response_feed": FEED_SCHEMA,
    "shard_csv_lines": _LINES_SCHEMA,
    "survey_questions": "column_name string, question_text string",
    "upload_files": "file_id bigint, file_name string, csv_text string",
}

# Default Parquet row group size. Each open file buffers one row group.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, either a single file or a folder of part files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`. Raise FileNotFoundError if it doesn't exist."""
    path = table_path(data_dir, name)
    if not Files(spark).exists(path):
        raise FileNotFoundError(f"No table at {path}")
    reader = spark.read
    if name in _DECLARED_SCHEMAS:
        reader = reader.schema(_DECLARED_SCHEMAS[name])
    return reader.parquet(path)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey responses for the current wave."""
    return read_table(spark, data_dir, "survey_responses")


def read_form(spark: SparkSession, data_dir: str) -> Form:
    """Load the current form's answer choices."""
    return Form.from_table(read_table(spark, data_dir, "answer_choices"))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back as a DataFrame."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


@contextmanager
def unsorted_writes(spark: SparkSession, n_folders: int) -> Iterator[None]:
    """Temporarily enable concurrent writers to avoid a sort when writing a few partitions.

    By default, Spark sorts each task's rows by the partition columns. Here, each task instead keeps
    a file open for each of the `n_folders` partitions, with one row group's buffer size split
    between them. Settings already configured on the session are preserved.
    """
    settings = {
        # A task falls back to sorting once it has this many files open.
        "spark.sql.maxConcurrentOutputFileWriters": n_folders + 1,
        "parquet.block.size": _ROW_GROUP_BYTES // n_folders,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
