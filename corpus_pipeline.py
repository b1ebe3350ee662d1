"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. All stages but the last preserve their input columns. Null texts pass
through and are packed as empty strings, duplicate rows are deduplicated, null ids sort last, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm import jobs
from formsift.llm.documents import rewrite_text
from formsift.llm.jaccard import drop_near_duplicates
from formsift.llm.personal_data import sanitise
from formsift.llm.suffix_dedup import remove_repeated_passages
from formsift.sources.storage import resolve_output_folder
from formsift.sources.tables import write_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic."""
    return jobs.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the earliest document in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in an earlier document."""
    return _refresh_char_count(rewrite_text(docs, remove_repeated_passages))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them."""
    return _refresh_char_count(rewrite_text(docs, sanitise))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk with its ids and sequence position."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet in a new shared directory."""
    output_dir = resolve_output_folder(spark, "corpus")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column is present."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
