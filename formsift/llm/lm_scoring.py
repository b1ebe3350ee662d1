"""Score documents with a context-mixing language model trained on the corpus.

Each text is tokenised into words, each followed by a space, and a final end token. The first two
bytes of a token are predicted from the previous token's suffix, and the rest from its own prefix.
A text is therefore a sequence of two kinds of *events*, token boundaries and words, and its coding
cost is the sum of their costs. The corpus is aggregated into distinct events with counts before the
bitwise model runs, so the work to train on or score a word is independent of its frequency.

Text blocks look up costs in event shards, which split the events into chunks and look those up in
long-context shards. Both tables grow with the corpus and stay distributed. A context has at most
65,536 distinct chunks, so even a prefix shared by most words does not cause a skewed group. Only
the short-context table, whose size is configurable, and a few hundred weights pass through the
driver.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import flat, list_offsets, to_list_array
from formsift.llm.blocks import Block, Blocks
from formsift.llm.context_mixing import (
    CONTEXT_BYTES,
    Mixer,
    ChunkCounts,
    update_bit_counts,
    cut,
)
from formsift.llm.documents import doc_id, text_or_empty
from formsift.llm.routing import LookupRequests, Router
from formsift.llm.runtime import (
    Columns,
    Store,
    map_cogroups,
    map_groups,
    map_partitions,
    scratch,
    union_by_name,
)
from formsift.llm.texts import Texts
from formsift.sources.storage import checkpoint

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 16 << 20
_N_TABLE_SLICES = 256
_END_TOKEN = b"\n"
_JOINT_BYTES = CONTEXT_BYTES + 2
_UNIGRAM_PRIOR = 0.1

# One row per hash bucket: its events, their training counts, and the indices each block requested.
_SHARD_SCHEMA = (
    "bucket int, events array<binary>, counts array<long>, n_tokens long, n_types long, "
    "blocks array<long>, asked array<array<int>>"
)
# The equivalent for long-context chunks. Here the requesters in `blocks` are event shards.
_CONTEXT_SHARD_SCHEMA = "bucket int, keys array<long>, counts array<long>, blocks array<long>, asked array<array<int>>"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, bits_per_byte double"
)


@dataclass(frozen=True)
class _Chain:
    """The distinct events in a batch of texts, sorted by bucket.

    `words` and `joints` hold the indices of each token's word event and boundary event.
    """

    events: Texts
    buckets: np.ndarray
    words: np.ndarray
    joints: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, router: Router) -> "_Chain":
        raw_words, word_offsets = texts.words()
        vocabulary, codes = raw_words.factorised()
        tokens = np.insert(codes, word_offsets[1:], len(vocabulary))

        def to_scalar(value: bytes) -> pa.Scalar:
            return pa.scalar(value, pa.large_binary())

        unpadded = pa.concat_arrays(
            [vocabulary.to_arrow(), pa.array([to_scalar(_END_TOKEN)])]
        )
        padded = pc.binary_join_element_wise(
            to_scalar(b"  "), unpadded, to_scalar(b" "), to_scalar(b"")
        )
        words = Texts.of(padded)
        ngrams = words.integers(CONTEXT_BYTES)
        suffixes = ngrams[words.offsets[1:] - CONTEXT_BYTES].astype("<u8")
        prefixes = ngrams[words.offsets[:-1]].astype("<u8") >> 16 << 32
        # Every text ends with the end token, so rolling also puts one before each text's start.
        boundaries = pa.array(
            suffixes[np.roll(tokens, 1)] | prefixes[tokens]
        ).dictionary_encode()
        boundary_bytes = (
            boundaries.dictionary.to_numpy()
            .view(np.uint8)
            .reshape(-1, 8)[:, :_JOINT_BYTES]
        )
        boundary_ends = len(words.data) + _JOINT_BYTES * np.arange(
            1, len(boundary_bytes) + 1
        )
        events = Texts(
            np.r_[words.data, boundary_bytes.ravel()],
            np.r_[words.offsets, boundary_ends],
        )

        buckets = router.buckets(events.hashes())
        order = np.sort(buckets << 32 | np.arange(len(events))) & 0xFFFFFFFF
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        boundary_ranks = ranks[len(words) + boundaries.indices.to_numpy()]
        offsets = word_offsets + np.arange(len(word_offsets))
        return cls(
            events.take(order), buckets[order], ranks[tokens], boundary_ranks, offsets
        )

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, self.offsets[:-1])


def score_documents(
    docs: DataFrame, is_training: Column, table_bits: int = 22
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    Words are split on ASCII whitespace and A-Z is lowercased. Returns for each input row:

    - doc_id, and held_out: true if the row was excluded from training (condition false or null);
    - n_tokens (including the end token), n_known (seen in training), train_tokens (corpus total);
    - base_score: the log10 probability under a unigram model with additive smoothing of 0.1;
    - score and bits_per_byte: the log10 probability and coding cost under the mixing model.

    The model is frozen for scoring, so identical texts get identical scores. A null or empty text
    consists of the end token only. Duplicate rows are each counted. With no training rows, every
    bit has probability 0.5. Other columns are ignored. The short-context table uses
    8 * 2 ** `table_bits` bytes.
    """
    if not 8 <= table_bits <= 26:
        raise ValueError("The table needs between 8 and 26 bits")
    spark = docs.sparkSession
    held_out = ~F.coalesce(is_training, F.lit(False))
    source = docs.select(doc_id(), held_out.alias("held_out"), text_or_empty())
    with scratch(spark) as store:
        blocks = Blocks.stored(source, store, _BLOCK_BYTES)
        router = Router.of(blocks, _TEXT_BYTES_PER_SHARD, "binary", np.add)
        with scratch(spark) as temp_store:
            requests = router.ask(
                blocks, lambda block: _build_event_requests(block, router)
            )
            routed = router.routed(requests, temp_store)
            shards = temp_store(
                map_groups(
                    routed.questions, "bucket", _build_event_shard, _SHARD_SCHEMA
                )
            )
            totals = shards.groupBy().sum("n_tokens", "n_types").first()
            n_tokens, n_types = (total or 0 for total in totals)
            costs = _compute_chunk_costs(shards, router, 1 << table_bits, temp_store)
            responses = store(
                routed.to_blocks(_build_event_responses(shards, costs, router))
            )

        def score_block(block: Block, block_responses: pa.RecordBatch) -> Columns:
            return _scores(block, block_responses, router, n_tokens, n_types)

        return checkpoint(blocks.map_answered(responses, score_block, _SCORES_SCHEMA))


def _build_event_requests(block: Block, router: Router) -> LookupRequests:
    chain = _Chain.of(block.texts, router)
    held_out = block.docs.field("held_out").to_numpy(zero_copy_only=False)
    training_mask = np.repeat(~held_out, np.diff(chain.offsets))
    occurrences = np.r_[chain.words[training_mask], chain.joints[training_mask]]
    counts = np.bincount(occurrences, minlength=len(chain.events))
    return LookupRequests(chain.buckets, chain.events.to_arrow(), counts)


def _build_event_shard(asked: pa.RecordBatch) -> Columns:
    events, event_indices = Texts.of(asked["keys"].flatten()).factorised()
    counts = np.bincount(event_indices, flat(asked["weights"])).astype(np.int64)
    is_boundary = (events.lengths > CONTEXT_BYTES) & (
        events.data[events.offsets[:-1] + CONTEXT_BYTES - 1] == 0x20
    )
    return (
        asked["bucket"][:1],
        to_list_array(events.to_arrow(), [0, len(events)]),
        [counts],
        [counts[~is_boundary].sum()],
        [np.count_nonzero(counts[~is_boundary])],
        *_requester_columns(asked, event_indices),
    )


def _build_context_shard(asked: pa.RecordBatch) -> Columns:
    keys, key_indices = np.unique(flat(asked["keys"]), return_inverse=True)
    counts = np.bincount(key_indices, flat(asked["weights"])).astype(np.int64)
    return (
        asked["bucket"][:1],
        [keys],
        [counts],
        *_requester_columns(asked, key_indices),
    )


def _requester_columns(asked: pa.RecordBatch, key_indices: np.ndarray) -> Columns:
    """Build a shard's `blocks` and `asked` columns: the requesters and their key indices."""
    indices_by_block = to_list_array(key_indices, list_offsets(asked["keys"]))
    return to_list_array(asked["block"], [0, len(asked)]), to_list_array(
        indices_by_block, [0, len(asked)]
    )


def _build_responses(shard: pa.RecordBatch, *value_arrays: np.ndarray) -> Columns:
    """Build one response row per requesting block, with the values for its requested keys."""
    requests = shard["asked"].flatten()
    key_indices = flat(requests)
    offsets = list_offsets(requests)
    bucket = pa.repeat(shard["bucket"][0], len(requests))
    return (
        shard["blocks"].flatten(),
        bucket,
        *[to_list_array(values[key_indices], offsets) for values in value_arrays],
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _build_chunk_requests(
    shard: pa.RecordBatch, router: Router
) -> tuple[LookupRequests, np.ndarray, np.ndarray]:
    """Build lookup requests for the distinct chunks in a shard's events.

    Also returns the chunk index and event index of each chunk occurrence.
    """
    keys, contexts, event_indices = cut(Texts.of(shard["events"].flatten()))
    encoded_keys = pa.array(keys).dictionary_encode()
    routing_keys = router.buckets(contexts) << 32 | encoded_keys.indices.to_numpy()
    routing_keys, chunk_indices = np.unique(routing_keys, return_inverse=True)
    counts = np.bincount(chunk_indices, flat(shard["counts"])[event_indices]).astype(
        np.int64
    )
    distinct_keys = encoded_keys.dictionary.take(routing_keys & 0xFFFFFFFF)
    return (
        LookupRequests(routing_keys >> 32, distinct_keys, counts),
        chunk_indices,
        event_indices,
    )


def _compute_chunk_costs(
    shards: DataFrame, router: Router, n_slots: int, store: Store
) -> DataFrame:
    """Train the model and materialise the cost in bits of each event shard's chunks."""
    router = replace(router, key_type="long")

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            chunk_requests, _, _ = _build_chunk_requests(shard, router)
            yield union_by_name(router.rows(shard["bucket"][0].as_py(), chunk_requests))

    with scratch(shards.sparkSession) as temp_store:
        requests = map_partitions(
            shards.select("bucket", "events", "counts"), build_requests, router.schema
        )
        routed = router.routed(requests, temp_store)
        contexts = map_groups(
            routed.questions, "bucket", _build_context_shard, _CONTEXT_SHARD_SCHEMA
        )
        contexts = temp_store(contexts)
        training_df = contexts.select("keys", "counts")
        table = shards.sparkSession.sparkContext.broadcast(
            _counted(training_df, n_slots)
        )
        costs = store(
            routed.to_blocks(
                _score_chunks(contexts, table, _train_mixer(training_df, table))
            )
        )
        table.unpersist()
        return costs


def _iter_training_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ChunkCounts]:
    for shard in _iter_shards(batches):
        counts = flat(shard["counts"])
        yield ChunkCounts(flat(shard["keys"])[counts > 0], counts[counts > 0])


def _counted(shards: DataFrame, n_slots: int) -> np.ndarray:
    """Build the short-context table by counting bits per partition, then summing by slice."""

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = np.zeros((n_slots, 2), np.int64)
        for chunks in _iter_training_chunks(batches):
            update_bit_counts(table, chunks)
        for slice_id, counts in enumerate(table.reshape(_N_TABLE_SLICES, -1)):
            if counts.any():
                yield [slice_id], [counts.tobytes()]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] += np.frombuffer(counts.as_buffer(), np.int64)
        yield list(totals), [
            total.astype(np.float32).tobytes() for total in totals.values()
        ]

    schema = "slice int, counts binary"
    partial_counts = map_partitions(shards, count_bits, schema).repartition("slice")
    table = np.zeros((n_slots, 2), np.float32)
    for slice_id, counts in map_partitions(
        partial_counts, merge_counts, schema
    ).collect():
        table.reshape(_N_TABLE_SLICES, -1)[slice_id] = np.frombuffer(counts, np.float32)
    return table


def _train_mixer(shards: DataFrame, table: Broadcast) -> Mixer:
    """Train a mixer online per shard, then average each parameter weighted by its training bits."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks in _iter_training_chunks(batches):
            mixer = Mixer()
            n_bits = mixer.learn(table.value, chunks)
            yield np.arange(len(n_bits)), mixer.parameters, n_bits

    averages = (
        map_partitions(
            shards, train_partition, "parameter int, value double, n_bits double"
        )
        .filter("n_bits > 0")
        .groupBy("parameter")
        .agg(F.expr("sum(value * n_bits) / sum(n_bits)"))
    )
    parameters = Mixer().parameters
    for parameter, value in averages.collect():
        parameters[parameter] = value
    return Mixer.of(parameters)


def _score_chunks(shards: DataFrame, table: Broadcast, mixer: Mixer) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in _iter_shards(batches):
            bits = mixer.cost(
                table.value, ChunkCounts(flat(shard["keys"]), flat(shard["counts"]))
            )
            yield _build_responses(shard, bits.astype(np.float32))

    return map_partitions(
        shards, score_partition, "block long, bucket int, bits array<float>"
    )


def _build_event_responses(
    shards: DataFrame, chunk_costs: DataFrame, router: Router
) -> DataFrame:
    """Return the training counts and costs in bits of the events each block requested."""

    def build_shard_responses(
        shard: pa.RecordBatch, chunk_responses: pa.RecordBatch
    ) -> Columns:
        _, chunk_indices, event_indices = _build_chunk_requests(shard, router)
        counts = flat(shard["counts"])
        costs = flat(chunk_responses.sort_by("bucket")["bits"])
        bits = np.bincount(event_indices, costs[chunk_indices], len(counts))
        return _build_responses(shard, counts, bits.astype(np.float32))

    keyed_shards = shards.withColumn("block", F.col("bucket").cast("long"))
    schema = "block long, bucket int, counts array<long>, bits array<float>"
    return map_cogroups(
        keyed_shards, chunk_costs, "block", build_shard_responses, schema
    )


def _scores(
    block: Block, responses: pa.RecordBatch, router: Router, n_tokens: int, n_types: int
) -> Columns:
    chain = _Chain.of(block.texts, router)
    counts = flat(responses["counts"])
    costs = flat(responses["bits"]).astype(np.float64)
    unigram_logp = np.log10(
        (counts + _UNIGRAM_PRIOR) / (n_tokens + _UNIGRAM_PRIOR * (n_types + 1))
    )
    bits = chain.total(costs[chain.words] + costs[chain.joints])
    return (
        *block.docs.flatten(),
        np.diff(chain.offsets),
        chain.total(np.minimum(counts, 1)[chain.words]),
        np.full(len(bits), n_tokens),
        chain.total(unigram_logp[chain.words]),
        -bits * np.log10(2),
        bits / chain.total((chain.events.lengths - 2)[chain.words]),
    )
