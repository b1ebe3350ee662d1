"""Tests that BPE encoding matches tiktoken and that decoding round-trips the text."""

import base64
import hashlib
import itertools
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from formsift.llm import bpe, jobs
from formsift.llm.texts import Texts
from formsift.llm.transducer import Transducer
from formsift.llm.utf8 import Utf8StreamDecoder
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    load_sample_documents,
)

_EDGE_CASE_TEXT = st.text(
    " \n\t\r\x1c\x85\xa0 'strevmldS1²٣é日\U0001f600.,-\x00́", max_size=30
)


def _make_reference_encoder(
    ranks: dict[bytes, int], pattern: str = bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _ranks(name: str) -> dict[bytes, int]:
    lines = (
        (Path(os.environ[bpe.TOKENIZER_DIR_VARIABLE]) / name).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def _encode_pieces(transducer: Transducer, pieces: list[str]) -> list[list[int]]:
    ids, offsets = transducer.encode(Texts.of(pa.array(pieces, pa.string())))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(_EDGE_CASE_TEXT, max_size=4))
def test_split_matches_regex_pattern(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    pieces = Texts(batch.data, bpe.split(batch)).to_arrow().to_pylist()
    assert pieces == [
        p.encode() for text in texts for p in regex.findall(bpe.SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("kind, pattern", [*enumerate([r"\p{L}", r"\p{N}", r"\s"])])
def test_character_classes_match_tiktoken(kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference_encoder = _make_reference_encoder(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    batch = Texts.of(pa.array([all_chars]))
    assert batch.data[
        batch.classes() == kind
    ].tolist() == reference_encoder.encode_ordinary(all_chars)


@pytest.mark.parametrize("seed", range(8))
def test_transducer_matches_tiktoken_for_random_merge_orders(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 4))).encode() for _ in range(50)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_transitions=50)
    reference_encoder = _make_reference_encoder(ranks, ".+")
    for n_pieces in (200, 3, 200):
        pieces = [
            "".join(rng.choices("abc", k=rng.randint(5, 40))) for _ in range(n_pieces)
        ]
        assert _encode_pieces(transducer, pieces) == list(
            map(reference_encoder.encode_ordinary, pieces)
        )


def test_lookahead_stays_bounded_in_very_long_pieces():
    ranks = _ranks("byte_bpe_50k.tiktoken")
    pieces = [
        "-" * 5000,
        "a" * 5001,
        "".join(random.Random(0).choices("etaoin", k=5000)),
    ]
    transducer = Transducer(ranks)
    assert _encode_pieces(transducer, pieces) == list(
        map(_make_reference_encoder(ranks).encode_ordinary, pieces)
    )
    assert transducer.longest_lookahead <= 2 * max(map(len, ranks))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc3\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_stream_decoder_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "日a".encode()] == [
        "",
        "",
        "日",
        "a",
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_documents_round_trip(spark, name):
    documents = [
        *edge_case_documents(),
        (7, "It's <|endoftext|>  we'll  see\n\n 12345"),
    ]
    vocabulary = bpe.Vocabulary.read(spark, name)
    reference_encoder = _make_reference_encoder(_ranks(name))
    encoded_df = bpe.encode(create_documents_df(spark, documents), vocabulary)
    rows = bpe.decode(
        encoded_df.withColumnRenamed("text", "original"), vocabulary
    ).collect()
    assert Counter((row.doc_id, row.original) for row in rows) == Counter(documents)
    assert preserves_other_columns(rows)
    for row in rows:
        assert row.text == (row.original or "")
        assert row.token_ids == reference_encoder.encode_ordinary(row.text)


def test_invalid_token_ids_decode_to_replacement_character(spark):
    vocabulary = bpe.Vocabulary.of(spark, {bytes([byte]): byte for byte in range(256)})
    token_id_lists = [None, [], [97, None, -1, 256, 10**6, 98], [97, 0xC3]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    texts = [row.text for row in bpe.decode(tokens_df, vocabulary).collect()]
    assert texts == ["", "", "a" + 4 * "�" + "b", "a�"]
    assert (
        bpe.encode_and_verify(create_documents_df(spark, []), vocabulary).collect()
        == []
    )
    assert (
        bpe.encode_and_verify(create_documents_df(spark, [(1, None)]), vocabulary)
        .first()
        .n_tokens
        == 0
    )


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.of(spark, {b"a": 0})
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.read(spark, "word_bpe_49k.json")


def test_token_digests_job_matches_reference_on_sample_data(spark, sample_dir):
    reference_encoder = _make_reference_encoder(_ranks("byte_bpe_50k.tiktoken"))
    expected = Counter()
    for doc_id, text in load_sample_documents(sample_dir):
        ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert collect_multiset(jobs.token_digests(spark, sample_dir)) == expected
