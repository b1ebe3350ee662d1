"""Test that each pipeline stage correctly processes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from formsift.llm import jobs
from formsift.sources.tables import write_table
from tests.llm import test_jaccard, test_suffix_dedup
from tests.llm.corpus import (
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
)
from tests.llm.test_packing import assert_packed
from tests.llm.test_personal_data import plain_search
from tests.support import read_rows


def _run_stages(spark, docs_df, data_dir, folder) -> list[list]:
    outputs, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_table(stage(spark, docs_df, data_dir), str(folder / name))
        outputs.append(docs_df.collect())
    return outputs


def _to_id_text_pairs(rows) -> list[tuple]:
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_produces_expected_output_on_sample(spark, sample_dir, tmp_path):
    docs_df = jobs.read_documents(spark, sample_dir)
    non_toxic, doc_deduped, passage_deduped, redacted, pieces = _run_stages(
        spark, docs_df, sample_dir, tmp_path
    )

    retained_ids = {row.doc_id for row in non_toxic}
    labels = read_rows(sample_dir, "labels")
    outcomes = Counter((row["toxic"], row["doc_id"] in retained_ids) for row in labels)
    assert (
        outcomes[1, True] <= 0.2 * outcomes[1, False]
        and outcomes[0, False] <= 0.02 * outcomes[0, True]
    )

    component_ids = {
        component_id
        for _, _, component_id in test_jaccard.brute_force_jaccard_dedup(
            _to_id_text_pairs(non_toxic)
        )
    }
    assert sorted(doc_deduped) == sorted(
        row for row in non_toxic if row.doc_id in component_ids
    )

    texts = dict(_to_id_text_pairs(passage_deduped))
    for (
        doc_id,
        _,
        removed_spans,
        kept_bytes,
    ) in test_suffix_dedup.brute_force_suffix_dedup(_to_id_text_pairs(doc_deduped)):
        assert (
            0 <= len(texts[doc_id].encode()) - len(kept_bytes) <= 6 * len(removed_spans)
        )

    assert len(redacted) == len(passage_deduped) and any(
        map(plain_search, texts.values())
    )
    assert not any(plain_search(row.text) for row in redacted)
    assert all(row.n_chars == len(row.text) for row in passage_deduped + redacted)
    assert_packed(pieces, _to_id_text_pairs(redacted))


def test_edge_case_documents_pass_through_all_stages(spark, sample_dir, tmp_path):
    docs_df = create_documents_df(spark, edge_case_documents()).selectExpr(
        "*", "7 AS n_bytes", "7 AS score"
    )
    *_, redacted, pieces = _run_stages(spark, docs_df, sample_dir, tmp_path)
    assert preserves_other_columns(redacted) and {
        (row.n_bytes, row.score) for row in redacted
    } == {(7, 7)}
    assert (None, None) in _to_id_text_pairs(redacted)
    assert_packed(pieces, _to_id_text_pairs(redacted))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
