"""Tests that sketches recover the exact paragraph-level diff between two document versions."""

from pyspark.sql import functions as F

from formsift.llm import fingerprints
from tests.llm.corpus import (
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
)


def _split_paragraphs(text: str | None) -> set[str]:
    return {part.strip(" \t\r") for part in (text or "").split("\n")} - {""}


def _make_paragraph_text(*spans: range) -> str:
    return "\n".join(f"paragraph {i}" for span in spans for i in span)


def test_sketch_diff_matches_exact_set_difference(spark):
    long_text = _make_paragraph_text(range(3000))
    pairs = [
        (None, ""),
        (None, "a"),
        ("a\nb", "b\n\n a \na"),
        (long_text, _make_paragraph_text(range(3, 3002))),
    ]
    pairs += [(long_text, _make_paragraph_text(range(2000, 4000))), (long_text, None)]
    pairs += [
        (_make_paragraph_text(range(n)), _make_paragraph_text(range(n // 2, 2 * n)))
        for n in range(1, 60)
    ]
    docs_df = spark.createDataFrame(pairs, "text string, other string")
    old_digests, new_digests = (
        fingerprints.paragraph_digests(F.nvl(c, F.lit(""))) for c in ("text", "other")
    )
    comparison_df = fingerprints.compare_versions(docs_df, {"found": "other"})
    rows = comparison_df.withColumns(
        {
            "removed": F.array_except(old_digests, new_digests),
            "added": F.array_except(new_digests, old_digests),
        }
    ).collect()
    for row in rows:
        old = _split_paragraphs(row.text)
        new = _split_paragraphs(row.other)
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.found.removed, row.found.added) == (
            sorted(row.removed),
            sorted(row.added),
        )
        assert (row.fingerprint == row.found.fingerprint) == (old == new)
    assert (
        rows[3].found.width == fingerprints.DEFAULT_SKETCH_WIDTH < rows[4].found.width
    )
    assert len(rows[3].fingerprint) < 2000


def test_deserialized_fingerprints_can_be_diffed(spark):
    def round_trip_sketch(text: str):
        cells = fingerprints.sketch(fingerprints.paragraph_digests(F.lit(text)))
        return fingerprints.from_fingerprint(fingerprints.to_fingerprint(cells))

    old_sketch = round_trip_sketch(_make_paragraph_text(range(200)))
    small_diff, large_diff = (
        fingerprints.diff_sketches(
            old_sketch, round_trip_sketch(_make_paragraph_text(range(n, 201)))
        )
        for n in (2, 150)
    )
    small_diff, large_diff = (
        spark.range(1).select(small_diff.alias("few"), large_diff.alias("many")).first()
    )
    assert (small_diff.complete, len(small_diff.removed), len(small_diff.added)) == (
        True,
        2,
        1,
    )
    assert not large_diff.complete


def test_edge_case_rows_preserve_columns_without_python_udfs(spark, capsys):
    docs_df = create_documents_df(spark, edge_case_documents()).withColumn(
        "digests", F.col("text")
    )
    comparison_df = fingerprints.compare_versions(docs_df, {"same": "digests"})
    rows = comparison_df.collect()
    assert len(rows) == len(edge_case_documents()) and preserves_other_columns(rows)
    assert {row.same.likeness for row in rows} == {1.0}
    comparison_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprints.compare_versions(create_documents_df(spark, []), {}).collect()
        == []
    )
