"""Small synthetic test corpora with edge-case rows."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.support import read_rows

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "rank",
    "text_hash",
    "document",
    "result",
    "digest",
    "node",
    "part",
    "spans",
    "a.b",
)

_SYLLABLES = ("ta", "ro", "Mi", "en", "sch", "é", "ü", "ñ", "日", "lo", "ka", "th")


def words(rng: random.Random, n: int) -> list[str]:
    """Generate `n` random words in mixed Unicode scripts."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int) -> str:
    """Generate a text of `n` random words with occasional line breaks."""
    return "".join(word + rng.choice("       \n") for word in words(rng, n))


def edge_case_documents() -> list[Document]:
    """Return null, blank, long, repetitive and overlapping texts, plus duplicate rows and IDs."""
    rng = random.Random(1)
    passage, duplicate_text, duplicate_row_text, null_id_text = (
        generate_text(rng, n) for n in (60, 120, 40, 50)
    )
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d e"]
    texts += ["x" * 49, "x" * 50, "x" * 300]
    texts += [
        "ab " * 200,
        "ab " * 90 + "\U0001f600\x00",
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        None,
    ]
    texts += [
        generate_text(rng, rng.randint(0, 80)) + passage + generate_text(rng, 30)
        for _ in range(12)
    ]
    texts += [
        duplicate_text[:offset] + "é" + duplicate_text[offset + 9 :]
        for offset in (3, 200, 400)
    ]
    texts += [
        generate_text(rng, 30_000) + passage,
        passage[:90],
        passage[70:],
        "è" + passage,
    ]
    ids = rng.sample(range(-20, 500), len(texts))
    documents = [
        *zip(ids, texts),
        (600, duplicate_row_text),
        (600, duplicate_row_text),
        (601, generate_text(rng, 30)),
        (601, duplicate_row_text),
    ]
    documents += [
        (None, null_id_text),
        (None, null_id_text + " more"),
        (None, duplicate_text),
        (None, None),
    ]
    return [*documents, (2**62, generate_text(rng, 20)), (-(2**62), "")]


def load_sample_documents(sample_dir: str) -> list[Document]:
    """Load the documents from a data directory."""
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


def create_documents_df(
    spark: SparkSession, documents: list[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a partitioned documents DataFrame with extra columns that have conflicting names."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    docs_df = spark.createDataFrame(table).repartition(n_partitions)
    return docs_df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def preserves_other_columns(rows: list[Row]) -> bool:
    """Return whether the conflicting columns were passed through unchanged."""
    return {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null document IDs last."""
    return float("inf") if doc_id is None else doc_id


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
