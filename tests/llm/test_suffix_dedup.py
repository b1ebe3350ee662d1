"""Test suffix ordering and passage deduplication against naive sorting and a sliding-window scan."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formsift.llm import jobs, routing
from formsift.llm.prefix_free import Parser
from formsift.llm.suffix_dedup import remove_repeated_passages
from formsift.llm.texts import Texts
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    rank,
    load_sample_documents,
)


def brute_force_suffix_dedup(documents, min_length: int = 50) -> list[tuple]:
    """Return (doc_id, n_bytes, removed_spans, kept_bytes) for each document."""
    first_rank_by_window, results = {}, []
    for doc_id, text in sorted(documents, key=lambda document: rank(document[0])):
        data, doc_rank = (text or "").encode(), rank(doc_id)
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_rank_by_window.setdefault(
                    data[start : start + min_length], doc_rank
                )
                < doc_rank
            ):
                removed_mask[start : start + min_length] = b"\1" * min_length
        removed_spans = tuple(
            match.span() for match in re.finditer(b"\1+", removed_mask)
        )
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        )
        results.append((doc_id, len(data), removed_spans, kept_bytes))
    return results


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Reduce the block size so duplicates span blocks even in small test corpora."""
    monkeypatch.setattr("formsift.llm.suffix_dedup._BLOCK_BYTES", 4000)


def _count_result_rows(rows) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=60), min_size=1), st.integers(1, 6)
)
def test_suffix_order_matches_naive_sort(texts, gap):
    texts = [*texts, texts[0] * 2]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = Parser(gap).suffix_order(
        Texts.of(pa.array(texts)), np.arange(len(suffixes))
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc ", min_size=50, max_size=300))
def test_every_match_contains_trigger_after_first_byte(text):
    parser = Parser.for_matches_of(50)
    triggers = parser.triggers(Texts.of(pa.array([text])))
    for start in range(len(text) - 49):
        assert ((triggers > start) & (triggers + parser.width <= start + 50)).any()


@pytest.mark.parametrize("crowded_above, fan_out", [(10_000, 4096), (3, 3)])
def test_edge_cases_match_brute_force(spark, monkeypatch, crowded_above, fan_out):
    monkeypatch.setattr(routing, "MAX_FAN_OUT", fan_out)
    documents = edge_case_documents()
    rows = remove_repeated_passages(
        create_documents_df(spark, documents), crowded_above=crowded_above
    ).collect()
    assert _count_result_rows(rows) == Counter(brute_force_suffix_dedup(documents))
    assert preserves_other_columns(rows)
    assert sum(row.text is None for row in rows) == sum(
        text is None for _, text in documents
    )


@pytest.mark.parametrize("length", [7, 16])
def test_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 10 else "abcd"
    documents = [
        (
            rng.randrange(150),
            "".join(rng.choices(alphabet, k=rng.randrange(90))) * rng.randint(1, 2),
        )
        for _ in range(200)
    ]
    rows = remove_repeated_passages(
        create_documents_df(spark, documents), length, crowded_above=25
    ).collect()
    assert _count_result_rows(rows) == Counter(
        brute_force_suffix_dedup(documents, length)
    )


def test_removes_very_long_run_as_single_span(spark):
    documents = [(1, "a" * 1_000_000), (2, "b" + "a" * 500_000 + "ab " * 200_000)]
    rows = (
        remove_repeated_passages(create_documents_df(spark, documents))
        .select("doc_id", "removed")
        .collect()
    )
    assert sorted(rows) == [(1, []), (2, [(1, 500_002)])]


def test_preserves_partially_matched_multibyte_characters(spark):
    passage = "the same passage, which has well over fifty bytes in it "
    documents = [(1, f"ä{passage}é"), (2, f"Ĥ{passage}è")]
    deduped_row = (
        remove_repeated_passages(create_documents_df(spark, documents))
        .filter("doc_id = 2")
        .first()
    )
    assert (deduped_row.text, bytes(deduped_row.kept_bytes)) == ("Ĥè", b"\xc4\xa8")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    assert collect_multiset(jobs.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in brute_force_suffix_dedup(
            load_sample_documents(sample_dir)
        )
    )
