"""Remove passages that also occur in an earlier document, via suffix arrays of a prefix-free parse.

Every string of the match length contains a trigger after its first byte, and equal strings share
the same first trigger. Suffixes are therefore partitioned by that trigger and sorted within each
task. For each occurrence, a task receives a *segment*: the phrase that ends with the trigger, plus
as much of the following phrases as a match can span. Four optimizations keep the shuffle small:

- Identical texts are parsed once, for the earliest of their documents.
- A trigger that occurs once in the corpus can't be in a duplicate, so its segment isn't shuffled.
- Each block deduplicates its segments, keeping the earliest document rank for each.
- Suffixes of a hot trigger are shuffled individually, partitioned by their full match to avoid skew.

Matches are compared byte by byte; hashes are only used for partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    flat,
    min_by_group,
    list_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from formsift.llm.blocks import Block, Blocks
from formsift.llm.documents import rank, unnest_document, document_struct, text_or_empty
from formsift.llm.prefix_free import Parser
from formsift.llm.routing import LookupRequests, Router, Tally
from formsift.llm.runtime import (
    Columns,
    make_batch_udf,
    map_cogroups,
    map_groups,
    scratch,
    union_by_name,
)
from formsift.llm.texts import Texts
from formsift.sources.storage import checkpoint

_BLOCK_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SUFFIXES_PER_SORT = 200_000

# Per-block state: the block's documents, its segments, and each segment's index in its requests.
_BLOCK_STATE_FIELDS = {
    "offsets": "array<long>",
    "docs": "array<struct<digest: binary, earliest: long>>",
    "starts": "array<int>",
    "lengths": "array<int>",
    "places": "array<int>",
}
_MATCHES_SCHEMA = (
    "block long, bucket int, earliest array<long>, firsts array<int>, lasts array<int>"
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _Matcher:
    length: int
    parser: Parser
    tally: Tally
    router: Router
    crowded_above: int

    def anchors(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigger hash, start offset and length of each segment."""
        triggers = self.parser.triggers(texts)
        text_ids = texts.holders(triggers)
        starts = np.maximum(np.r_[0, triggers][:-1], texts.offsets[text_ids])
        lengths = (
            np.minimum(triggers - 1 + self.length, texts.offsets[text_ids + 1]) - starts
        )
        can_match = lengths >= self.length
        return (
            self.parser.trigger_hashes(texts, triggers[can_match]),
            starts[can_match],
            lengths[can_match],
        )

    def segments(self, block: Block, count_responses: pa.RecordBatch) -> Columns:
        """Build a block's segment requests, weighted by earliest rank, and its state row."""
        texts = block.texts
        keys, starts, lengths = self.anchors(texts)
        counts = self.tally.counts(keys, count_responses)
        candidates = np.flatnonzero(counts > 1)
        distinct, inverse = texts.excerpts(starts[candidates], lengths[candidates])
        first_indices = min_by_group(inverse, candidates, len(distinct))

        # Split segments with a hot trigger into one part per match; all others are a single part.
        is_hot = counts[first_indices] > self.crowded_above
        n_parts = np.where(is_hot, distinct.lengths - self.length + 1, 1)
        part_starts = concat_ranges(distinct.offsets[:-1], n_parts)
        part_lengths = np.repeat(distinct.lengths - n_parts + 1, n_parts)
        part_keys = np.repeat(keys[first_indices], n_parts)
        is_split = np.repeat(is_hot, n_parts)
        part_keys[is_split] = distinct.hash_spans(
            part_starts[is_split], part_lengths[is_split]
        )
        buckets = self.router.buckets(part_keys)
        order = np.argsort(buckets << 32 | part_starts)
        request_keys, key_indices = distinct.excerpts(
            part_starts[order], part_lengths[order]
        )
        buckets = min_by_group(key_indices, buckets[order], len(request_keys))

        part_ids = concat_ranges(lengths_to_offsets(n_parts)[inverse], n_parts[inverse])
        starts = concat_ranges(starts[candidates], n_parts[inverse])
        key_indices = key_indices[np.argsort(order)[part_ids]]
        min_ranks = min_by_group(
            key_indices, _ranks(block.docs, texts.offsets, starts), len(request_keys)
        )
        state_arrays = (
            texts.offsets,
            block.docs,
            starts,
            part_lengths[part_ids],
            key_indices,
        )
        block_state = {
            name: to_list_array(array, [0, len(array)])
            for name, array in zip(_BLOCK_STATE_FIELDS, state_arrays)
        }
        requests = self.router.rows(
            block.number, LookupRequests(buckets, request_keys.to_arrow(), min_ranks)
        )
        return union_by_name(requests, {"block": [block.number], **block_state})

    def verdicts(self, requests: pa.RecordBatch) -> Columns:
        """Return each segment's earliest rank, and its first and last match with an earlier rank.

        All matches in a segment overlap at its trigger, so these two determine the bytes to remove.
        """
        distinct, inverse = Texts.of(requests["keys"].flatten()).factorised()
        min_ranks = min_by_group(inverse, flat(requests["weights"]), len(distinct))
        firsts = np.zeros(len(distinct), np.int32)
        lasts = np.full(len(distinct), -1, np.int32)
        for indices in self._rivals(distinct):
            first, last = self._repeated_matches(
                distinct.take(indices), min_ranks[indices]
            )
            firsts[indices[last >= 0]], lasts[indices[last >= 0]] = (
                first[last >= 0],
                last[last >= 0],
            )
        offsets = list_offsets(requests["keys"])
        columns = [
            to_list_array(values[inverse], offsets)
            for values in (min_ranks, firsts, lasts)
        ]
        return requests["block"], requests["bucket"], *columns

    def _rivals(self, segments: Texts) -> list[np.ndarray]:
        """Batch the indices of segments that share a trigger, keeping each trigger in one batch."""
        triggers = self.parser.triggers(segments)
        segment_triggers = triggers[
            np.searchsorted(triggers, segments.offsets[:-1], side="right")
        ]
        hashes = self.parser.trigger_hashes(segments, segment_triggers)
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        candidates = np.flatnonzero(counts[inverse] > 1)
        n_batches = -(-len(candidates) * self.parser.gap // _SUFFIXES_PER_SORT)
        batches = (
            candidates[inverse[candidates] % n_batches == i] for i in range(n_batches)
        )
        return [batch for batch in batches if len(batch)]

    def _repeated_matches(
        self, segments: Texts, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        n_matches = segments.lengths - self.length + 1
        positions = concat_ranges(segments.offsets[:-1], n_matches)
        order = self.parser.suffix_order(segments, positions)
        positions = positions[order]
        segment_ids = offsets_to_segment_ids(lengths_to_offsets(n_matches))[order]
        matches = (
            segments.windows(positions, self.length).view(f"S{self.length}").ravel()
        )
        groups = np.cumsum(run_start_mask(matches)) - 1
        is_duplicate = (
            ranks[segment_ids]
            > min_by_group(groups, ranks[segment_ids], len(groups))[groups]
        )
        segment_ids = segment_ids[is_duplicate]
        match_offsets = positions[is_duplicate] - segments.offsets[segment_ids]
        return min_by_group(segment_ids, match_offsets, len(ranks)), -min_by_group(
            segment_ids, -match_offsets, len(ranks)
        )

    def spans(self, block_state: pa.RecordBatch, matches: pa.RecordBatch) -> Columns:
        """Return the merged duplicate spans of each document in a block."""
        docs, matches = block_state["docs"].flatten(), matches.sort_by("bucket")
        offsets, starts, lengths, key_indices = (
            flat(block_state[name])
            for name in ("offsets", "starts", "lengths", "places")
        )
        min_ranks, firsts, lasts = (
            flat(column)[key_indices] for column in matches.columns[2:]
        )
        is_duplicate = _ranks(docs, offsets, starts) > min_ranks
        ends = starts + np.where(is_duplicate, lengths, lasts + self.length)
        starts = starts + np.where(is_duplicate, 0, firsts)

        matched = np.flatnonzero(is_duplicate | (lasts >= 0))
        matched = matched[np.argsort(starts[matched])]
        starts = starts[matched]
        ends = np.maximum.accumulate(ends[matched])
        text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
        is_span_start = run_start_mask(text_ids) | (starts > np.r_[0, ends][:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        text_starts = offsets[text_ids[is_span_start]]
        spans = to_struct_array(start=starts - text_starts, end=ends - text_starts)
        return *docs.flatten(), to_list_array(spans, np.searchsorted(starts, offsets))


def _ranks(
    docs: pa.StructArray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return docs.field("earliest").to_numpy()[
        np.searchsorted(offsets, positions, side="right") - 1
    ]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, crowded_above: int = 10_000
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes also found in a document with a smaller id.

    Matches are found in the original input, may overlap, and never cross document boundaries.
    Returns the documents with `n_bytes`, `removed` (maximal removed spans, as byte offsets),
    `kept_bytes`, and the remaining `text`, which keeps any character a span only partly covers.

    Null, empty and short texts are unchanged, as are passages repeated only within one text. Null
    ids rank last. Rows of equal rank, including duplicate rows, aren't deduplicated against each
    other. Triggers that occur more than `crowded_above` times are spread across buckets to avoid
    skew; this threshold doesn't affect the result.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    texts_df = (
        docs.select(rank(), text_or_empty())
        .filter(F.octet_length("text") >= min_bytes)
        .groupBy("text")
        .agg(F.min("rank").alias("earliest"))
    )
    spans_df = _repeats(
        texts_df.select(digest, "earliest", "text"), min_bytes, crowded_above
    )
    # Both join sides are plain shuffles, so AQE can split partitions skewed by a very common text.
    joined_df = docs.select(digest, rank(), document_struct(docs)).join(
        spans_df, "digest", "left"
    )

    text = F.col("document.text").cast("string")
    full_span = F.array(F.struct(F.lit(0), F.octet_length(text))).cast(_SPANS_TYPE)
    removed = F.when(F.col("rank") > F.col("earliest"), full_span).otherwise(
        F.col("removed")
    )
    schema = f"text string, n_bytes long, removed {_SPANS_TYPE}, kept_bytes binary"
    return unnest_document(
        joined_df,
        make_batch_udf(docs.sparkSession, _remove_spans, schema)(text, removed),
    )


def _repeats(texts_df: DataFrame, min_bytes: int, crowded_above: int) -> DataFrame:
    """Return each text's digest, earliest rank and duplicate spans. Texts must be distinct."""
    spark = texts_df.sparkSession
    parser = Parser.for_matches_of(min_bytes)
    with scratch(spark) as store:
        with scratch(spark) as temp_store:
            blocks = Blocks.stored(texts_df, temp_store, _BLOCK_BYTES)
            tally = Tally.of(blocks, _TEXT_BYTES_PER_BUCKET)
            router = Router.of(blocks, _TEXT_BYTES_PER_BUCKET, "binary", np.minimum)
            matcher = _Matcher(min_bytes, parser, tally, router, crowded_above)
            counts_df = tally.ask(
                blocks, lambda texts: matcher.anchors(texts)[0], temp_store
            )
            schema = ", ".join(
                [router.schema, *map(" ".join, _BLOCK_STATE_FIELDS.items())]
            )
            segments_df = store(
                blocks.map_answered(counts_df, matcher.segments, schema)
            )
        routed = router.routed(
            segments_df.filter("bucket IS NOT NULL").drop(*_BLOCK_STATE_FIELDS), store
        )
        matches_df = map_groups(
            routed.questions, "bucket", matcher.verdicts, _MATCHES_SCHEMA
        )
        block_state_df = segments_df.filter("bucket IS NULL").select(
            "block", *_BLOCK_STATE_FIELDS
        )
        schema = f"digest binary, earliest long, removed {_SPANS_TYPE}"
        return checkpoint(
            map_cogroups(
                block_state_df,
                routed.to_blocks(matches_df),
                "block",
                matcher.spans,
                schema,
            )
        )


def _remove_spans(text: pa.Array, removed: pa.ListArray) -> Columns:
    texts = Texts.of(text)
    spans = removed.flatten()
    span_offsets = list_offsets(removed)
    text_starts = texts.offsets[offsets_to_segment_ids(span_offsets)]
    starts, ends = (
        text_starts + spans.field(name).to_numpy() for name in ("start", "end")
    )

    def drop_spans(span_starts: np.ndarray, span_ends: np.ndarray) -> pa.Array:
        remaining = texts.cut(
            np.r_[0, span_ends], np.r_[span_starts, len(texts.data)]
        ).data
        return Texts(
            remaining,
            texts.offsets - lengths_to_offsets(span_ends - span_starts)[span_offsets],
        ).to_arrow()

    kept_bytes = drop_spans(starts, ends)
    is_continuation_byte = np.r_[texts.data & 0xC0 == 0x80, False]
    for _ in range(3):
        starts = starts + is_continuation_byte[starts]
        ends = ends - is_continuation_byte[ends]
    kept_text = pc.if_else(
        text.is_valid(), drop_spans(starts, ends).view(pa.large_string()), None
    )
    return kept_text, texts.lengths, to_list_array(spans, span_offsets), kept_bytes
