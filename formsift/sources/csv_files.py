"""Read and write CSV files with headers. Quotes are doubled and backslashes are literal."""

import csv
import io
import os
import re
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsift.sources.storage import Files
from formsift.sources.tables import create_small_df

_BYTES_PER_COPY_TASK = 64 << 20

# Without charToEscapeQuoteEscaping, the reader treats a quoted NUL as an escape character.
DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark trims whitespace on write by default.
_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    multi_line: bool = False,
    **options: object,
) -> DataFrame:
    """Read a CSV file, folder or glob. Without a schema or `infer_types`, all columns are strings.

    Empty and missing fields become null, extra fields are ignored and whitespace is preserved.
    A header mismatch between files fails the job to prevent misaligned columns. Schema inference
    requires an extra pass over the data. With `multi_line`, quoted fields may contain line breaks,
    but files are no longer splittable. Additional options are passed to Spark's CSV reader.
    """
    # Spark logs a stack trace when given a single glob, so expand it here and escape the matches.
    paths = [_escape_glob(path) for path in Files(spark).paths(location)]
    if not paths:
        raise FileNotFoundError(f"No CSV input at {location}")
    reader = spark.read.options(**{**DIALECT, "enforceSchema": False, **options})
    return reader.csv(
        paths, schema, header=True, inferSchema=infer_types, multiLine=multi_line
    )


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError unless the folder is new, is empty or contains earlier Spark output."""
    fs = Files(spark)
    has_content = fs.is_file(folder) or fs.exists(f"{folder}/*")
    if has_content and not fs.exists(f"{folder}/{{_SUCCESS,_temporary,part-*}}"):
        raise FileExistsError(f"{folder} holds something other than earlier output")


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with CSV part files and read them back as a DataFrame.

    All values round-trip except empty strings, which are read back as null.
    """
    check_replaceable(df.sparkSession, folder)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(folder, header=True)
    return read_csv(df.sparkSession, folder, df.schema, multi_line=True, lineSep="\n")


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a single CSV file with one header, overwriting any existing file.

    Part files are written in parallel. On a file system mounted on the executors, tasks then copy
    each part to its byte offset in the output; on HDFS, the parts are merged with native concat.
    Other file systems raise ValueError. Use `write_csv` to skip concatenation when a single file
    isn't required.
    """
    spark = df.sparkSession
    fs = Files(df.sparkSession)
    if not fs.local_path(path) and not fs.can_relink(path):
        raise ValueError(
            f"Many tasks can't write one file at {path}; keep the folder of parts"
        )
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    with fs.staging_folder_beside(path) as staging_dir:
        df.write.mode("append").options(**_WRITE_OPTIONS).csv(
            staging_dir, compression="none"
        )
        fs.write_text(f"{staging_dir}/header", header.getvalue())
        files_df = spark.read.format("binaryFile").load(_escape_glob(staging_dir))
        # The header file sorts before the part files by name.
        parts = sorted(files_df.selectExpr("_metadata.file_name", "length").collect())
        if local_dir := fs.local_path(staging_dir):
            _concat_files_in_parallel(spark, local_dir, parts, "joined")
            fs.publish(f"{staging_dir}/joined", path)
        else:
            header_path, *part_paths = (
                f"{staging_dir}/{name}" for name, size in parts if size
            )
            fs.relink(header_path, part_paths)
            fs.publish(header_path, path)


def _concat_files_in_parallel(
    spark: SparkSession, folder: str, parts: Sequence[tuple[str, int]], target_name: str
) -> None:
    """Concatenate files, given as (name, size) pairs, in parallel. Task retries are idempotent."""

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(
            os.open(f"{folder}/{target_name}", os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as target:
            for batch in batches:
                for part in batch.to_pylist():
                    target.seek(part["offset"])
                    with open(f"{folder}/{part['name']}", "rb") as source:
                        shutil.copyfileobj(source, target, 1 << 20)
                yield batch

    names, sizes = zip(*parts)
    offsets_df = create_small_df(
        spark, zip(names, accumulate(sizes, initial=0)), "name string, offset long"
    )
    n_tasks = min(len(parts), sum(sizes) // _BYTES_PER_COPY_TASK + 1)
    copied_df = offsets_df.repartition(n_tasks, "offset").mapInArrow(
        copy_parts, offsets_df.schema
    )
    copied_df.write.format("noop").mode("append").save()


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_piece: int = 250_000
) -> None:
    """Restore archived text lines (file_name, line_no, line_text) to files in a new folder.

    Large files are split into chunks, each starting with the file's header, so that no single task
    has to write an entire file. Chunk names end with the original file name, so a glob such as
    `*.csv` matches the same data as it would for the original files.
    """
    is_header = F.col("line_no") == 1
    chunked_df = lines_df.withColumn(
        "piece_no", F.expr(f"line_no div {lines_per_piece}")
    )
    last_chunks_df = chunked_df.groupBy("file_name").agg(
        F.max("piece_no").alias("last_piece")
    )
    headers_df = (
        lines_df.filter(is_header)
        .join(last_chunks_df, "file_name")
        .withColumn("piece_no", F.expr("explode(sequence(0L, last_piece))"))
    )
    select_exprs = ("concat(piece_no, '-', file_name) AS piece", "line_no", "line_text")
    (
        chunked_df.filter(~is_header)
        .selectExpr(*select_exprs)
        .union(headers_df.selectExpr(*select_exprs))
        .repartition("piece")
        .sortWithinPartitions("piece", "line_no")
        .drop("line_no")
        .write.partitionBy("piece")
        .text(folder)
    )
