"""Test exact top-k search in the block-max index and toxicity scoring on held-out labels."""

import random

import numpy as np
import pytest

from formsift.llm import jobs
from formsift.llm.block_max import BlockMaxIndex
from formsift.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    generate_text,
)
from tests.support import read_rows

# Synthetic insults used as test data.
_INSULTS = ("grobnik", "wazzock", "plonker")


def _create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.mark.parametrize("k", [1, 7, 100, 900])
def test_index_returns_exact_nearest_neighbours(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (700, 40)) * (rng.random((700, 40)) < 0.1)
    dense = dense[np.argsort(dense.argmax(axis=1))].astype(float)
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse, 40, block_size=16)
    for query, row in zip(sparse[::7], dense[::7]):
        expected = np.argsort(-dense @ row, kind="stable")[:k]
        actual, scores = index.search(query, k)
        assert actual.tolist() == expected.tolist()
        assert scores.tolist() == (dense @ row)[expected].tolist()


def test_handles_edge_case_documents_and_labels(spark):
    rng = random.Random(0)

    def generate_toxic_text() -> str:
        return generate_text(rng, 40) + ", ".join(rng.choices(_INSULTS, k=3)).title()

    examples = [
        (1000 + n, generate_toxic_text() if n < 30 else generate_text(rng, 40))
        for n in range(200)
    ]
    labels = [(doc_id, int(doc_id < 1030)) for doc_id, _ in examples]
    labels += [(1000, 0), (1001, 1), (1100, None), (None, 1), (5000, 1)]
    docs_df = create_documents_df(
        spark, [*examples, *edge_case_documents(), (2000, generate_toxic_text())]
    )
    model = ToxicityModel.fit(
        docs_df, _create_labels_df(spark, labels), max_examples=150
    )
    assert model.n_examples.sum() <= 150

    rows = model.score(docs_df).collect()
    assert len(rows) == docs_df.count() and preserves_other_columns(rows)
    assert {row.doc_id for row in rows if row.score >= 0.3} == {
        *range(1000, 1030),
        2000,
    }
    unlabelled_row = next(row for row in rows if row.doc_id == 2000)
    assert set(unlabelled_row.toxic_terms) & set(_INSULTS)
    assert all(
        1000 <= neighbour.doc_id < 1030 and neighbour.toxic_share == 1
        for neighbour in unlabelled_row.neighbours
    )
    non_toxic_df = model.drop_toxic(docs_df, 0.3)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs_df.columns,
        len(rows) - 31,
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_constant_score_with_too_few_labels(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    rows = (
        ToxicityModel.fit(docs_df, _create_labels_df(spark, labels))
        .score(docs_df)
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx([score, score])


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        ToxicityModel.fit(docs_df, _create_labels_df(spark, [(1, 1)]))
        .score(docs_df)
        .collect()
        == []
    )


def test_predicts_held_out_labels_on_sample(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = jobs.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    results = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(results).T
    assert y_pred[y_true == 1].mean() >= 0.8
    assert y_pred[y_true == 0].mean() <= 0.02
    assert ((scores - y_true) ** 2).mean() < 0.3 * y_true.var()
