"""Information-theoretic sanitisation: redact identifiers and the terms that reveal them.

The protected entities are the identifiers in the corpus. Redacting an address is of little use if
the text retains a name or rare word that almost always co-occurs with it. The disclosure of an
entity e by a term t is their pointwise mutual information (PMI), normalised by the entity's
information content:

    disclosure = log(P(e | t) / P(e)) / -log P(e)

Probabilities are computed over all documents. A disclosure of 1 means the term identifies the
entity with certainty. Terms that reach the thresholds are generalised or removed everywhere, even
in documents that don't mention the entity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import distinct, to_list_array, to_struct_array
from formsift.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    unnest_document,
    text_or_empty,
    join_results_by_key,
)
from formsift.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    entity,
    find_identifiers,
    find_candidate_texts,
)
from formsift.llm.runtime import Columns, Store, make_batch_udf, map_batches, scratch
from formsift.llm.texts import Terms, Texts
from formsift.sources.storage import checkpoint

GENERALISED, REMOVED = "generalised", "removed"

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
# Size of the Bloom filters that drop most irrelevant terms and texts before a shuffle.
_BLOOM_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for classifying a term as revealing.

    A term co-occurs with an entity if a document contains both, at any distance. The term must
    co-occur outside identifier spans in at least `min_support` distinct texts; otherwise every
    rare word would appear to fully disclose an entity.
    """

    generalise_from: float = 0.95
    remove_from: float = 1.0
    min_support: int = 3


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each term that reaches a threshold, its maximum disclosure and redaction `kind`."""
    with scratch(docs.sparkSession) as store:
        return checkpoint(_compute_revealing_terms(docs, policy, store).drop("bit"))


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's doc_id and the spans of its `identifiers` and `revealing` terms.

    Spans are (kind, start, end) with code point offsets, sorted by kind and start. A null or empty
    text has no spans. Ids don't affect detection and may be null or duplicated. Duplicate rows all
    count towards probabilities, but only once towards support. An entity present in every document
    has zero information content, so no term is flagged for it. Other columns are ignored.
    """
    with scratch(docs.sparkSession) as store:
        return checkpoint(_find_pii_spans(docs, policy, store).drop(*DOC_KEY))


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans detected by `find_personal_data` from each document's `text`.

    Identifiers are replaced with their kind in brackets, and generalised terms with [name],
    [number] or [term]. Overlapping spans are merged. Null texts and texts without spans are
    unchanged.
    """
    with scratch(docs.sparkSession) as store:
        pii_spans = checkpoint(
            _find_pii_spans(docs, policy, store)
            .select(*DOC_KEY, F.concat("identifiers", "revealing").alias("spans"))
            .filter("size(spans) > 0")
            .dropDuplicates(DOC_KEY)
        )

    def redact_batch(texts: pa.Array, spans: pa.ListArray) -> Columns:
        return [list(map(_redact_spans, texts.to_pylist(), spans.to_pylist()))]

    redact_udf = make_batch_udf(docs.sparkSession, redact_batch, "text string")
    docs_with_spans = join_results_by_key(docs, pii_spans)
    return unnest_document(
        docs_with_spans, redact_udf(F.col("document.text").cast("string"), "spans")
    )


def _compute_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy, store: Store
) -> DataFrame:
    source = docs.select(*key_columns(), text_or_empty()).drop("rank")
    n_docs = docs.count()
    threshold = min(policy.generalise_from, policy.remove_from)
    information_content = F.log(n_docs / F.col("n_entity"))
    # Since n_both <= n_entity, a term with a higher document frequency can't reach the threshold.
    max_doc_freq = F.ceil(
        F.col("n_entity") * F.exp((1 - threshold) * information_content)
    )
    mentions = store(
        _frequent_entity_mentions(source, policy.min_support, store)
        .filter(F.col("n_entity") < n_docs)
        .withColumn("reach", max_doc_freq)
    )
    global_max_doc_freq = mentions.agg(F.max("reach")).first()[0] or 0
    is_candidate = F.col("n_term").between(policy.min_support, global_max_doc_freq)
    frequencies = store(_document_frequencies(source).filter(is_candidate))
    bloom_filter = _broadcast_bloom_filter(frequencies)
    candidate_terms = map_batches(
        _holders(source, mentions),
        lambda batch: _extract_candidate_terms(batch, bloom_filter),
        "text_hash long, term string, is_free boolean",
    )

    disclosure = 1 + F.try_divide(
        F.log(F.col("n_both") / F.col("n_term")), information_content
    )
    kind = F.when(F.col("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    return (
        candidate_terms.join(frequencies, "term")
        .join(mentions, "text_hash")
        .filter("n_term <= reach")
        .groupBy("entity", "n_entity", "term", "bit", "n_term")
        .agg(F.sum("n_rows").alias("n_both"), F.count_if("is_free").alias("support"))
        .filter((F.col("support") >= policy.min_support) & (disclosure >= threshold))
        .groupBy("term", "bit")
        .agg(F.max(disclosure).alias("disclosure"))
        .withColumn("kind", kind)
    )


def _frequent_entity_mentions(
    source: DataFrame, min_support: int, store: Store
) -> DataFrame:
    """Return (entity, text_hash, n_rows, n_entity) rows for entities that meet `min_support`.

    Entities that occur in exactly the same texts have the same revealing terms, so they are
    deduplicated to one representative. This avoids join fan-out where, for example, a list of
    addresses would be joined to its terms once per address.
    """
    raw_mentions = map_batches(
        source, _extract_mentions, "text_hash long, entity string"
    )
    mentions = store(
        raw_mentions.groupBy("text_hash", "entity").agg(F.count("*").alias("n_rows"))
    )
    entities = store(
        mentions.groupBy("entity")
        .agg(
            F.sum("n_rows").alias("n_entity"),
            F.count("*").alias("support"),
            F.bit_xor("text_hash").alias("texts_hash"),
        )
        .filter(F.col("support") >= min_support)
        .groupBy("n_entity", "support", "texts_hash")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "n_entity")
    )
    return mentions.join(entities, "entity")


def _holders(source: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the distinct texts referenced by `mentions`, plus Bloom filter false positives."""
    bloom_filter = _broadcast_bloom_filter(
        mentions.select(F.pmod("text_hash", F.lit(_BLOOM_FILTER_BITS)).alias("bit"))
    )

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        return batch.filter(
            _might_contain(
                bloom_filter, batch["text_hash"].to_numpy() % _BLOOM_FILTER_BITS
            )
        ).columns

    return map_batches(
        source, filter_batch, "text_hash long, text string"
    ).dropDuplicates(["text_hash"])


def _document_frequencies(source: DataFrame) -> DataFrame:
    """Return each term with its Bloom filter bit and document frequency (n_term)."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        terms = Texts.of(batch["text"]).terms()
        doc_term_pairs = distinct(terms.holders << 32 | terms.codes)
        codes, n_docs = np.unique(doc_term_pairs & 0xFFFFFFFF, return_counts=True)
        term_strings = terms.vocabulary.take(codes)
        return term_strings, _hash_terms_to_bits(term_strings), n_docs

    return (
        map_batches(
            source.select("text"), count_terms, "term string, bit long, n_docs long"
        )
        .groupBy("term", "bit")
        .agg(F.sum("n_docs").alias("n_term"))
    )


def _find_pii_spans(
    docs: DataFrame, policy: DisclosurePolicy, store: Store
) -> DataFrame:
    revealing_terms = store(_compute_revealing_terms(docs, policy, store))
    bloom_filter = _broadcast_bloom_filter(revealing_terms)
    scan_results = store(
        map_batches(
            docs.select(doc_id(), *key_columns(), text_or_empty()),
            lambda batch: _scan_for_pii(batch, bloom_filter),
            f"doc_id long, rank long, text_hash long, identifiers {_SPANS_TYPE}, "
            "suspects array<struct<term: string, start: long, end: long>>",
        )
    )
    confirmed_spans = store(
        scan_results.select(*DOC_KEY, F.inline("suspects"))
        .join(revealing_terms, "term")
        .groupBy(DOC_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias(
                "revealing"
            )
        )
    )
    pii_spans = scan_results.drop("suspects").join(confirmed_spans, DOC_KEY, "left")
    return pii_spans.withColumn("revealing", F.coalesce("revealing", F.array()))


def _iter_texts_with_identifiers(
    column: pa.Array, texts: Texts
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, identifier spans) for each text that contains an identifier."""
    for row in find_candidate_texts(texts).tolist():
        text = column[row].as_py()
        if spans := find_identifiers(text):
            yield row, text, spans


def _extract_mentions(batch: pa.RecordBatch) -> Columns:
    """Extract the distinct entities mentioned in each document."""
    mentions = {
        (row, entity(text, span))
        for row, text, spans in _iter_texts_with_identifiers(
            batch["text"], Texts.of(batch["text"])
        )
        for span in spans
    }
    rows, entities = zip(*mentions) if mentions else ((), ())
    return batch["text_hash"].take(pa.array(rows, pa.int64())), entities


def _extract_candidate_terms(batch: pa.RecordBatch, bloom_filter: Broadcast) -> Columns:
    """Extract each text's distinct terms that pass the Bloom filter.

    Each term is flagged with whether it occurs outside an identifier at least once in that text.
    """
    texts = Texts.of(batch["text"])
    terms = texts.terms()
    candidates = _filter_occurrences(bloom_filter, terms)
    starts, ends = _to_code_point_offsets(texts, terms, candidates)
    _, is_outside = _locate(
        batch["text"], texts, terms.holders[candidates], starts, ends
    )
    occurrences = terms.holders[candidates] << 32 | terms.codes[candidates]
    doc_term_pairs = distinct(occurrences)
    term_strings = terms.vocabulary.take(doc_term_pairs & 0xFFFFFFFF)
    occurs_outside = np.isin(
        doc_term_pairs, distinct(occurrences[is_outside]), assume_unique=True
    )
    return batch["text_hash"].take(doc_term_pairs >> 32), term_strings, occurs_outside


def _scan_for_pii(batch: pa.RecordBatch, bloom_filter: Broadcast) -> Columns:
    """Find each document's identifiers and the terms outside them that pass the Bloom filter."""
    texts = Texts.of(batch["text"])
    terms = texts.terms()
    candidates = _filter_occurrences(bloom_filter, terms)
    starts, ends = _to_code_point_offsets(texts, terms, candidates)
    identifiers, is_outside = _locate(
        batch["text"], texts, terms.holders[candidates], starts, ends
    )
    outside_indices = np.flatnonzero(is_outside)
    term_strings = terms.vocabulary.take(terms.codes[candidates[outside_indices]])
    term_spans = to_struct_array(
        term=term_strings, start=starts[outside_indices], end=ends[outside_indices]
    )
    offsets = np.searchsorted(
        terms.holders[candidates[outside_indices]], np.arange(len(texts) + 1)
    )
    return (
        *batch.drop_columns("text").columns,
        identifiers,
        to_list_array(term_spans, offsets),
    )


def _locate(
    column: pa.Array,
    texts: Texts,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[list[list[Span]], np.ndarray]:
    """Return each text's identifier spans and a mask of the given occurrences outside them."""
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    identifiers = [[]] * len(texts)
    is_outside = np.ones(len(row_indices), bool)
    for row, _, spans in _iter_texts_with_identifiers(column, texts):
        row_slice = slice(offsets[row], offsets[row + 1])
        identifiers[row], is_outside[row_slice] = spans, ~_overlap_mask(
            starts[row_slice], ends[row_slice], spans
        )
    return identifiers, is_outside


def _to_code_point_offsets(
    texts: Texts, terms: Terms, indices
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected occurrences' start and end offsets, in code points within each text."""
    continuation_positions = np.flatnonzero(texts.data & 0xC0 == 0x80)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_positions, byte_offsets)

    text_starts = to_code_points(texts.offsets)[terms.holders[indices]]
    return (
        to_code_points(terms.starts[indices]) - text_starts,
        to_code_points(terms.ends[indices]) - text_starts,
    )


def _overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: list[Span]
) -> np.ndarray:
    n_started = np.searchsorted(sorted(span.start for span in spans), ends)
    return n_started > np.searchsorted(
        sorted(span.end for span in spans), starts, side="right"
    )


def _hash_terms_to_bits(terms: pa.Array) -> np.ndarray:
    return (Texts.of(terms).hashes() % _BLOOM_FILTER_BITS).view(np.int64)


def _broadcast_bloom_filter(bits_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from the `bit` column.

    At most one row per 64-bit word is collected to the driver.
    """
    words = bits_df.groupBy(F.expr("bit DIV 64")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    word_indices, values = (column.to_numpy() for column in words.toArrow().columns)
    bloom_filter = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[word_indices] = values
    return bits_df.sparkSession.sparkContext.broadcast(bloom_filter)


def _might_contain(bloom_filter: Broadcast, bits: np.ndarray) -> np.ndarray:
    return (bloom_filter.value[bits // 64] >> bits % 64 & 1).astype(bool)


def _filter_occurrences(bloom_filter: Broadcast, terms: Terms) -> np.ndarray:
    """Return the indices of occurrences that pass the Bloom filter, including false positives."""
    return np.flatnonzero(
        _might_contain(bloom_filter, _hash_terms_to_bits(terms.vocabulary))[terms.codes]
    )


def _redact_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(
        (Span(**span) for span in spans), key=lambda s: (s.start, -s.end)
    ):
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                _make_placeholder(span.kind, text[span.start : span.end]),
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _make_placeholder(kind: str, value: str) -> str:
    if kind in IDENTIFIER_KINDS:
        return f"[{kind}]"
    if kind == REMOVED:
        return ""
    return (
        "[number]"
        if value.isnumeric()
        else "[name]" if value[0].isupper() else "[term]"
    )
