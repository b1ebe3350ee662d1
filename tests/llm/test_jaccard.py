"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import pytest

from formsift.llm import jobs
from formsift.llm.components import compute_component_labels, join_component_labels
from formsift.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from formsift.llm.runtime import scratch
from tests.llm import corpus
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    preserves_other_columns,
    edge_case_documents,
    rank,
)

_COLUMNS = ("doc_id", "n_shingles", "component_id")


def _compute_shingles_and_edges(
    documents, threshold_pct: int, shingle_size: int
) -> tuple[list[set], list[tuple]]:
    shingle_sets, edges = [], []
    for _, text in documents:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                edges.append((i, j))
    return shingle_sets, edges


def brute_force_jaccard_dedup(
    documents, threshold_pct: int = 80, shingle_size: int = 5
) -> Counter:
    """Return a multiset with one (doc_id, n_shingles, component_id) tuple per document."""
    shingle_sets, edges = _compute_shingles_and_edges(
        documents, threshold_pct, shingle_size
    )
    components = [{idx} for idx in range(len(shingle_sets))]
    for i, j in edges:
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    return Counter(
        (doc_id, len(shingles), min((documents[idx][0] for idx in members), key=rank))
        for (doc_id, _), shingles, members in zip(documents, shingle_sets, components)
    )


def _generate_near_duplicates(seed: int) -> list:
    """Generate documents by chaining small edits, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [corpus.words(rng, n) for n in (12, 40, 90)]
    for _ in range(250):
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 4)] = rng.choices(
            ["the", "of"], k=rng.randint(0, 2)
        )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def test_clusters_edge_cases_and_pair_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    documents = edge_case_documents() + [
        (700 + n, " ".join(words[:n])) for n in (104, 84, 67)
    ]
    actual = collect_multiset(
        cluster_near_duplicates(create_documents_df(spark, documents)), *_COLUMNS
    )
    assert actual == brute_force_jaccard_dedup(documents)
    assert (804, 100, 784) in actual and (767, 63, 767) in actual


@pytest.mark.parametrize(
    "percent, size, cell", [(80, 5, 2_000_000), (80, 5, 200), (90, 2, 500)]
)
def test_near_duplicate_clusters_match_brute_force(spark, percent, size, cell):
    documents = _generate_near_duplicates(cell)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, documents), percent / 100, size, cell
    )
    assert collect_multiset(clusters_df, *_COLUMNS) == brute_force_jaccard_dedup(
        documents, percent, size
    )


def test_counts_each_edge_once(spark):
    documents = _generate_near_duplicates(0) + edge_case_documents()
    degrees = Counter(
        node
        for edge in _compute_shingles_and_edges(documents, 80, 5)[1]
        for node in edge
    )
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, documents), shingles_per_cell=900, count_links=True
    )
    expected = Counter((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(documents))
    assert collect_multiset(clusters_df, "doc_id", "n_links") == expected


def test_keeps_one_row_per_cluster(spark):
    text = "a b c d e f g h i j k l m n"
    documents = [
        (2, text),
        (1, text + " o"),
        (1, text + " o"),
        (None, text),
        (3, None),
        (4, None),
    ]
    documents += [(5, "same words"), (5, "Same words")]
    rows = drop_near_duplicates(create_documents_df(spark, documents)).collect()
    assert sorted(row.doc_id for row in rows) == [
        1,
        3,
        4,
        5,
    ] and preserves_other_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force_jaccard_dedup(corpus.load_sample_documents(sample_dir))
    assert (
        collect_multiset(jobs.text_duplicates(spark, sample_dir), *_COLUMNS) == expected
    )


def test_job_counts_edges_per_document(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:n]) for n in (104, 84, 84, 70, 20)] + [None]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_multiset(
        jobs.text_duplicates(spark, str(tmp_path)), "doc_id", "component_id", "n_links"
    )
    assert actual == Counter(
        [(0, 0, 2), (1, 0, 3), (2, 0, 3), (3, 0, 2), (4, 4, 0), (5, 5, 0)]
    )


def test_contracts_components_until_edges_fit_in_one_task(spark):
    path_edges = [(i, i + 1) for i in range(99)]
    star_edges = [(100, i) for i in range(101, 200)]
    edges_df = spark.createDataFrame(path_edges + star_edges, "one long, other long")
    with scratch(spark) as store:
        labels = compute_component_labels(store(edges_df), store, links_per_task=20)
        rows = join_component_labels(spark.range(201).toDF("node"), labels).collect()
    assert len({row.label for row in rows}) == 3
    assert len({(row.label, row.node // 100) for row in rows}) == 3
