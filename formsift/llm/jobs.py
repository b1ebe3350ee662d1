"""Jobs that run the corpus operators on a data directory with production settings.

Jobs output digests instead of full texts and token ids, so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.bpe import Vocabulary, encode_and_verify
from formsift.llm.documents import fold
from formsift.llm.embeddings import find_near_duplicate_vectors
from formsift.llm.identifiers import IDENTIFIER_KINDS
from formsift.llm.jaccard import cluster_near_duplicates
from formsift.llm.line_dedup import remove_repeated_units
from formsift.llm.lm_scoring import score_documents
from formsift.llm.packing import pack
from formsift.llm.personal_data import find_personal_data
from formsift.llm.suffix_dedup import remove_repeated_passages
from formsift.llm.toxicity import ToxicityModel
from formsift.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
# A 50-word passage that starts and ends mid-sentence usually has this many words in full sentences.
PASSAGE_WORDS = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return read_table(spark, data_dir, "documents")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return its token count and digests of ids and decoded text."""
    vocabulary = Vocabulary.read(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_and_verify(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges, cluster and keep flag at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 90% of the corpus."""
    return score_documents(read_documents(spark, data_dir), is_training=fold(10) != 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents and return per-document statistics."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` and the labels in `data_dir`, excluding the 25% holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~_is_held_out_label()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a 0.3 threshold, and evidence."""
    docs = read_documents(spark, data_dir)
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out_label().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxic_terms", " ").alias("toxic_terms"),
        F.to_json("neighbours").alias("neighbours"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentence runs; return each text and its removed spans (start:end)."""
    docs = remove_repeated_units(
        read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    )
    removed = _format_spans("removed", "start", "end").alias("removed")
    n_chars = F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)")
    return docs.select(
        "doc_id",
        "text",
        "n_units",
        "n_removed",
        n_chars.alias("n_chars_removed"),
        removed,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's identifier counts by kind and all spans to redact (kind:start:end)."""
    fields = ("kind", "start", "end")

    def count_identifiers(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_identifiers(kind).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS],
        F.sha2(_format_spans("identifiers", *fields), 256).alias("base_sha256"),
        _format_spans(F.concat("identifiers", "revealing"), *fields).alias("spans"),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and add a checksum for each chunk."""
    vocabulary = Vocabulary.read(docs.sparkSession, "byte_bpe_50k.json", tokenizer_dir)
    return pack(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("packed_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "packed_ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edge count and cluster, using Jaccard >= 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir), count_links=True)


def _is_held_out_label() -> Column:
    return F.coalesce(fold(4) == 2, F.lit(True))


def _format_spans(spans: Column | str, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
    )
    return F.array_join(formatted, ",")


JOBS = (
    token_digests,
    packing_plan,
    text_duplicates,
    repeated_passages,
    repeated_lines,
    embedding_duplicates,
    language_model_scores,
    toxicity_scores,
    personal_data_spans,
)
