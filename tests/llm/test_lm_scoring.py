"""Test the unigram baseline scores and the context-mixing model's training and normalisation."""

import itertools
import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formsift.llm import jobs, routing
from formsift.llm.context_mixing import Mixer, ChunkCounts, update_bit_counts, cut
from formsift.llm.documents import fold
from formsift.llm.lm_scoring import score_documents
from formsift.llm.texts import Texts
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    rank,
    load_sample_documents,
    words,
)


def _assert_base_scores_match(rows, documents) -> None:
    tokenized_docs = [
        [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]
        for _, text in documents
    ]
    held_out_mask = [
        doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in documents
    ]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_mask)
        if not held_out
        for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens),)
        for (doc_id, _), held_out, tokens in zip(
            documents, held_out_mask, tokenized_docs
        )
    ]
    sorted_results = (
        sorted(result, key=lambda row: (rank(row[0]), row[2]))
        for result in (rows, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:5] == expected_row[:5]
        assert row.base_score == pytest.approx(expected_row[5], rel=1e-9)
        assert -math.inf < row.score < 0


def _keys(events: list) -> np.ndarray:
    return cut(Texts.of(pa.array(events))).keys


def test_training_reduces_loss_and_probabilities_sum_to_one():
    rng = random.Random(0)
    train_keys, held_out_keys = (
        _keys([f"  {word} " for word in words(rng, n)]) for n in (30_000, 3000)
    )
    train_counts = ChunkCounts(*np.unique(train_keys, return_counts=True))
    bit_counts = np.zeros((1 << 20, 2), np.int64)
    update_bit_counts(bit_counts, train_counts)
    bit_counts, mixer = bit_counts.astype(np.float32), Mixer()

    def compute_losses(query_keys: np.ndarray) -> np.ndarray:
        keys, inverse = np.unique(np.r_[train_keys, query_keys], return_inverse=True)
        counts = np.bincount(inverse[: len(train_keys)], minlength=len(keys))
        return mixer.cost(bit_counts, ChunkCounts(keys, counts))[
            inverse[len(train_keys) :]
        ]

    initial_loss = compute_losses(held_out_keys).sum()
    mixer.learn(bit_counts, train_counts)
    assert compute_losses(held_out_keys).sum() < 0.97 * initial_loss
    byte_pairs = [
        bytes(pair)
        for pair in itertools.product(range(256), repeat=2)
        if pair[0] != 0x20
    ]
    next_chunk_keys = _keys([b"  ta" + chunk for chunk in [b" ", *byte_pairs]])
    assert (2 ** -compute_losses(next_chunk_keys)).sum() == pytest.approx(1, abs=1e-4)


def test_long_context_counts_match_brute_force_prefix_counts():
    events = [
        f"  {word} ".encode() for word in words(random.Random(1), 500) if len(word) < 12
    ]
    bit_strings = ["".join(f"{byte:08b}" for byte in event) for event in events]
    prefix_counts = Counter(
        bits[:end] for bits in bit_strings for end in range(len(bits) + 1)
    )
    keys, _, event_indices = cut(Texts.of(pa.array(events)))
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    context_counts = (
        ChunkCounts(unique_keys, counts)
        .long_counts()
        .transpose(0, 2, 1)
        .reshape(-1, 16, 2)
    )
    for i, bits in enumerate(bit_strings):
        expected = [
            [prefix_counts[bits[:pos] + bit] for bit in "01"]
            for pos in range(32, len(bits))
        ]
        actual = context_counts[inverse[event_indices == i]].reshape(-1, 2)
        assert actual[: len(expected)].tolist() == expected


def test_learns_vocabulary_much_larger_than_hash_table(spark):
    rng = random.Random(2)
    # These URLs are synthetic test data.
    urls = [
        "http://" + "".join(rng.choices(string.ascii_lowercase, k=8))
        for _ in range(4000)
    ]
    train_docs = [(n, " ".join(rng.choices(urls[:2000], k=20_000))) for n in range(5)]
    docs_df = create_documents_df(
        spark, [*train_docs, (100, " ".join(urls[:2000])), (101, " ".join(urls[2000:]))]
    )
    scored_df = score_documents(docs_df, F.col("doc_id") < 100, table_bits=8)
    seen_url_bits, unseen_url_bits = (
        row.bits_per_byte * 16 for row in sorted(scored_df.filter("held_out").collect())
    )
    assert seen_url_bits < math.log2(2000) + 3
    assert unseen_url_bits > 8 * math.log2(26)


@pytest.mark.parametrize("fan_out", [4096, 3])
def test_scores_edge_case_documents(spark, monkeypatch, fan_out):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", fan_out)
    documents = edge_case_documents()
    rows = score_documents(
        create_documents_df(spark, documents), fold(10) != 0, table_bits=18
    ).collect()
    _assert_base_scores_match(rows, documents)
    assert len({row.score for row in rows if row.doc_id == 600}) == 1


def test_scores_depend_on_word_order_without_held_out_leakage(spark):
    train_docs = [(n, "north east south west " * 20) for n in range(10)]
    eval_docs = [(100, "north east south west"), (101, "west south east north")]

    def compute_scores(documents, n_partitions: int) -> list[float]:
        docs_df = create_documents_df(spark, documents, n_partitions)
        scored_df = score_documents(docs_df, F.col("doc_id") < 100, table_bits=16)
        return [
            row.score
            for row in sorted(scored_df.filter("doc_id IN (100, 101)").collect())
        ]

    forward_score, reversed_score = compute_scores(train_docs + eval_docs, 1)
    assert forward_score > reversed_score + 3
    extra_docs = [(n, eval_docs[1][1]) for n in range(200, 250)]
    assert compute_scores(train_docs + eval_docs + extra_docs, 4) == pytest.approx(
        [forward_score, reversed_score]
    )


def test_untrained_model_predicts_uniform_bits(spark):
    rows = score_documents(
        create_documents_df(spark, [(1, "ab c"), (2, None)]), F.lit(False), 8
    ).collect()
    assert [row.bits_per_byte for row in rows] == pytest.approx([8, 8])
    assert (
        score_documents(create_documents_df(spark, []), F.lit(True), 8).collect() == []
    )


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, sample_dir):
    documents = load_sample_documents(sample_dir)
    scored_df = jobs.language_model_scores(spark, sample_dir)
    _assert_base_scores_match(scored_df.collect(), documents)
    held_out = {row.doc_id: row for row in scored_df.filter("held_out").collect()}
    train_vocab, held_out_vocab = set(), set()
    for doc_id, text in documents:
        (held_out_vocab if doc_id in held_out else train_vocab).update(
            text.encode().lower().split()
        )
    # The baseline maps all out-of-vocabulary words to one token, so add the cost of identifying each.
    oov_penalty = math.log10(len(held_out_vocab - train_vocab))
    baseline_score = sum(
        r.base_score - oov_penalty * (r.n_tokens - r.n_known) for r in held_out.values()
    )
    assert sum(row.score for row in held_out.values()) > 0.95 * baseline_score
