"""Test line and paragraph deduplication, including the offsets of removed spans."""

import random
import re
from collections import Counter

from formsift.llm.__main__ import main
from formsift.llm.line_dedup import PARAGRAPH_SEPARATOR, remove_repeated_units
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    load_sample_documents,
    words,
)


def _count_result_rows(rows) -> Counter:
    return Counter((row.doc_id, row.text, *map(tuple, row.removed)) for row in rows)


def test_keeps_only_first_occurrence(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    documents = [
        (2, "é\n  SHARED  ﬁle\n\nown"),
        (1, "Shared file\n\nx\nx"),
        (None, "own\nlast"),
    ]
    documents += [
        (3, None),
        (4, ""),
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
        (7, f"{long_text}\nend"),
    ]
    rows = remove_repeated_units(create_documents_df(spark, documents)).collect()
    longest_doc = next(row for row in rows if row.doc_id == 7)
    assert (longest_doc.text, longest_doc.n_units, longest_doc.n_removed) == (
        "end",
        50_001,
        50_000,
    )
    assert _count_result_rows(row for row in rows if row is not longest_doc) == Counter(
        [
            (1, "Shared file\n\nx\n", (15, 16)),
            (2, "é\n\nown", (2, 16)),
            (None, "last", (0, 4)),
        ]
        + documents[3:8]
    )
    assert preserves_other_columns(rows)


def test_keeps_shared_line_once_across_texts_with_same_id(spark):
    rows = remove_repeated_units(
        create_documents_df(spark, [(1, "both\na"), (1, "both\nb")])
    ).collect()
    assert sorted(row.n_removed for row in rows) == [0, 1]


def test_paragraph_dedup_respects_min_chars(spark):
    documents = [(1, "one\ntwo\n\nok"), (2, "ok\n \none two\n\none\nthree")]
    rows = remove_repeated_units(
        create_documents_df(spark, documents), PARAGRAPH_SEPARATOR, min_chars=3
    ).collect()
    assert _count_result_rows(rows) == Counter(
        [documents[0], (2, "ok\n \none\nthree", (5, 14))]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(create_documents_df(spark, [])).collect() == []


def test_removes_duplicate_passage_within_line_but_keeps_short_repeats(spark):
    rng = random.Random(0)
    passage = "".join(
        " ".join(words(rng, 9)) + rng.choice([". ", "?  ", "。"]) for _ in range(6)
    )
    original = f"Thank you. An opening. {passage}An ending."
    documents = [
        (1, original),
        (2, f"Née. {passage.lower()}Own words. Thank you. More."),
        (3, None),
    ]
    documents += [
        (4, "Thank you."),
        (5, f"new\n{original}"),
        (1, original),
        (None, f"Last. {passage}"),
    ]
    rows = remove_repeated_units(
        create_documents_df(spark, documents), passage_words=20
    ).collect()
    assert _count_result_rows(rows) == Counter(
        [
            (1, original),
            (1, original),
            (2, "Née. Own words. Thank you. More.", (5, 5 + len(passage))),
        ]
        + [(3, None), (4, "Thank you."), (5, "new\n", (4, 4 + len(original)))]
        + [(None, "Last. ", (6, 6 + len(passage)))]
    )
    assert preserves_other_columns(rows)


def test_reordered_exclamations_are_not_a_duplicate_passage(spark):
    exclamations = [f"{word}!! " for word in words(random.Random(1), 40)]
    documents = [(1, "".join(exclamations)), (2, "".join(reversed(exclamations)))]
    rows = remove_repeated_units(
        create_documents_df(spark, documents), passage_words=20
    ).collect()
    assert _count_result_rows(rows) == Counter(documents)


def test_removes_only_whole_lines_without_sentence_boundaries(spark):
    docs_df = create_documents_df(spark, edge_case_documents())
    columns = ("doc_id", "text", "n_units", "n_removed")
    passage_dedup_df = remove_repeated_units(docs_df, passage_words=20)
    assert collect_multiset(passage_dedup_df, *columns) == collect_multiset(
        remove_repeated_units(docs_df), *columns
    )


def test_line_dedup_matches_reference_on_sample(spark, sample_dir):
    seen, expected = set(), Counter()
    for doc_id, text in sorted(load_sample_documents(sample_dir)):
        retained_lines = []
        for line in text.splitlines(keepends=True):
            dedup_key = tuple(line.casefold().split())
            if not dedup_key or dedup_key not in seen:
                retained_lines.append(line)
            seen.add(dedup_key)
        expected[doc_id, "".join(retained_lines)] += 1
    result_df = remove_repeated_units(
        create_documents_df(spark, load_sample_documents(sample_dir))
    )
    assert collect_multiset(result_df, "doc_id", "text") == expected


def test_cli_job_matches_reference_on_sample(spark, sample_dir, tmp_path):
    seen_lines = set()
    seen_sentences = set()
    expected = Counter()

    def is_new(unit: str, seen: set) -> bool:
        dedup_key = tuple(unit.casefold().split())
        n_before = len(seen)
        seen.add(dedup_key)
        return not dedup_key or len(seen) > n_before

    for doc_id, text in sorted(load_sample_documents(sample_dir)):
        deduped, duplicate_run = "", []
        for line in (
            line for line in text.splitlines(keepends=True) if is_new(line, seen_lines)
        ):
            if len(line.split()) < 20:
                deduped += line
                continue
            for sentence in [*re.findall(r"(?s).*?[.!?]\s+|.+", line), ""]:
                if is_new(sentence, seen_sentences):
                    n_words = sum(
                        n
                        for duplicate in duplicate_run
                        if (n := len(duplicate.split())) >= 4
                    )
                    deduped, duplicate_run = (
                        deduped + "".join(duplicate_run) * (n_words < 20) + sentence,
                        [],
                    )
                else:
                    duplicate_run.append(sentence)
        expected[doc_id, deduped] += 1
    main(["repeated_lines", sample_dir, f"{tmp_path}/out"])
    assert (
        collect_multiset(spark.read.parquet(f"{tmp_path}/out"), "doc_id", "text")
        == expected
    )
