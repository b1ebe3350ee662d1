"""Test that packing keeps all tokens, leaves no gaps, and follows the sum-of-squares heuristic."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from formsift.llm import jobs
from formsift.llm.bpe import TOKENIZER_DIR_VARIABLE, Vocabulary
from formsift.llm.packing import Piece, SumOfSquaresPacker, pack
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    load_sample_documents,
)


def assert_packed(pieces, documents, max_seq_len: int = 1024) -> None:
    """Assert that each document token appears in exactly one piece and no sequence needs padding."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ[TOKENIZER_DIR_VARIABLE]}/byte_bpe_50k.json"
    )
    tokenizer.encode_special_tokens = True
    expected = Counter()
    actual = Counter()
    seq_lengths = defaultdict(int)
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), pos, token) for pos, token in enumerate(token_ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.packed_ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(token_ids, piece.start)
        )
        assert piece.length == len(token_ids) > 0
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert all(
        n == max_seq_len or (n < max_seq_len and n.bit_count() == 1)
        for n in seq_lengths.values()
    )


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(20)

    def compute_placement_cost(level: int, length: int) -> int:
        counts = packer.level_counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return int((counts[1:-1] ** 2).sum())

    for _ in range(2000):
        length = rng.randint(1, 19)
        feasible_levels = [
            level
            for level in range(21 - length)
            if level == 0 or packer.level_counts[level]
        ]
        min_cost = min(
            compute_placement_cost(level, length) for level in feasible_levels
        )
        list(packer.add(Piece(0, length, 0, np.zeros(length, np.int32))))
        assert (packer.level_counts**2).sum() == min_cost
    # With uniformly distributed lengths, at most about sqrt(documents * size) windows stay open.
    assert packer.n_open**2 < 2000 * 20


@pytest.mark.parametrize("size, max_open", [(1024, 4096), (100, 3)])
def test_packs_edge_case_documents_without_losing_tokens(spark, size, max_open):
    documents = [*edge_case_documents(), (7, "before <|endoftext|> after")]
    vocabulary = Vocabulary.read(spark, "byte_bpe_50k.json")
    packed_df = pack(
        create_documents_df(spark, documents),
        vocabulary,
        size,
        max_open_windows=max_open,
    )
    assert_packed(packed_df.coalesce(1).collect(), documents, size)


def test_empty_input_returns_no_rows(spark):
    assert jobs.pack_with_checksums(create_documents_df(spark, [])).collect() == []


def test_packs_sample_with_checksums(spark, sample_dir):
    pieces = jobs.pack_with_checksums(jobs.read_documents(spark, sample_dir)).collect()
    assert_packed(pieces, load_sample_documents(sample_dir))
    assert all(piece.ids_crc32 == zlib.crc32(piece.packed_ids) for piece in pieces)
