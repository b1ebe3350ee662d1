"""Exact Jaccard similarity join on word shingles, with prefix filters under several global orders.

Two sufficiently similar sets share a prefix element under *every* global ordering of shingles. The
first ordering sorts by corpus frequency, rarest first. It prunes most documents immediately, since
their prefix shingles occur nowhere else, and groups the rest into cells. Within a cell, candidate
pairs must also share prefix elements under two hash orderings. A pair is verified only if it passes
all three filters and could merge two connected components.
"""

import hashlib
import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import (
    distinct,
    flat,
    list_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from formsift.llm.blocks import Block, Blocks
from formsift.llm.components import compute_component_labels, join_component_labels
from formsift.llm.documents import (
    DOC_KEY,
    doc_id,
    key_columns,
    nest_with_key,
    text_or_empty,
)
from formsift.llm.prefix_filters import (
    CellMember,
    JaccardThreshold,
    find_owned_edges,
    find_spanning_edges,
)
from formsift.llm.routing import Tally
from formsift.llm.runtime import Columns, Store, map_small_groups, scratch
from formsift.llm.texts import Texts
from formsift.sources.storage import checkpoint

_BLOCK_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 8 << 20
_SETS_PER_CELL = 8192
_PROFILE_SCHEMA = (
    "doc_id long, rank long, text_hash long, n_shingles long, "
    "digest binary, n_unique long, prefix array<long>, shingles array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shingles_per_cell: int = 2_000_000,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components, with edges at Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. For each row, returns doc_id,
    n_shingles, component_id (the smallest id in its cluster) and `kept`, which flags the earliest
    document in each cluster. No edge is missed, barring 64-bit hash collisions within a document
    pair. `count_links` adds n_links, the number of other rows directly connected to the row. This
    requires verifying every edge, which is quadratic in the size of a near-duplicate group.

    A text with too few words forms one shingle. A null text or one without words has no shingles
    and no edges. Rows with a null id are matched as usual and rank last; a cluster of only such
    rows has a null component_id. If different texts share the smallest id, the one with the
    smallest hash is kept. Duplicate rows get the same result. Other columns are ignored, and empty
    input produces no rows.

    Sets that share a prefix shingle are compared in one task if they total at most
    `shingles_per_cell` shingles, and across multiple tasks otherwise. The result is the same.
    """
    return _build_clusters(
        docs, threshold, shingle_words, shingles_per_cell, count_links
    ).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    shingles_per_cell: int = 2_000_000,
) -> DataFrame:
    """Return the documents that `cluster_near_duplicates` keeps, deduplicating repeated rows."""
    clusters = _build_clusters(
        docs, threshold, shingle_words, shingles_per_cell, count_links=False
    )
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    deduped = (
        nest_with_key(docs)
        .groupBy(DOC_KEY)
        .agg(F.min_by("document", tiebreaker).alias("document"))
    )
    return deduped.join(
        clusters.filter("kept").select(DOC_KEY).distinct(), DOC_KEY
    ).select("document.*")


def shingle_sets(texts: Texts, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, word_offsets = texts.words()
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, n_words))
    padded = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(n_words):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[i : i + len(rolling_hashes)]
        )
    hashes = mix64(rolling_hashes).view(np.int64)
    ends = np.where(
        word_counts > 0, padded_offsets[1:] - n_words + 1, padded_offsets[:-1]
    )
    return [
        distinct(hashes[start:end])
        for start, end in zip(padded_offsets.tolist(), ends.tolist())
    ]


def _build_clusters(
    docs: DataFrame,
    min_similarity: float,
    shingle_words: int,
    cell_size: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1], and a shingle needs a word")
    threshold = JaccardThreshold(Fraction(min_similarity).limit_denominator(10_000))
    with scratch(docs.sparkSession) as store:
        with scratch(docs.sparkSession) as temp_store:
            source = docs.select(doc_id(), *key_columns(), text_or_empty())
            blocks = Blocks.stored(source, temp_store, _BLOCK_BYTES)
            profiles = store(
                _build_shingle_profiles(blocks, shingle_words, threshold, temp_store)
            )
        sets = store(_deduplicate_sets(profiles))
        join = _SimilarityJoin(sets, threshold, cell_size, store)

        members = store(
            join_component_labels(
                sets.select("node", "digest", "earliest"), join.labels()
            )
        )
        representatives = store(
            members.groupBy("label").agg(F.min("earliest").alias("leader"))
        )
        clustered = members.join(representatives, "label")
        if count_links:
            clustered = clustered.join(join.link_counts(), "node")
        rows = profiles.select("doc_id", *DOC_KEY, "n_shingles", "digest")
        singletons = rows.filter("digest IS NULL").withColumn(
            "leader", F.struct(*DOC_KEY, "doc_id")
        )
        return checkpoint(
            singletons.unionByName(
                rows.join(clustered, "digest"), allowMissingColumns=True
            ).selectExpr(
                "doc_id",
                *DOC_KEY,
                "n_shingles",
                "leader.doc_id AS component_id",
                "leader.rank = rank AND leader.text_hash = text_hash AS kept",
                *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
            )
        )


def _build_shingle_profiles(
    blocks: Blocks, n_words: int, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    """Return each document's shingle count, plus its set if its prefix has a shared shingle."""
    tally = Tally.of(blocks, _TEXT_BYTES_PER_BUCKET)
    responses = tally.ask(
        blocks, lambda texts: np.concatenate(shingle_sets(texts, n_words)), store
    )

    def build_profile(shingles: np.ndarray, counts: np.ndarray) -> tuple:
        size = len(shingles)
        n_unique = int(np.count_nonzero(counts == 1))
        if not size or n_unique >= threshold.prefix_length(size):
            return size, None, None, None, None
        prefix_indices = np.argsort(counts, kind="stable")[
            n_unique : threshold.prefix_length(size)
        ]
        digest = hashlib.blake2b(shingles, digest_size=16).digest()
        return size, digest, n_unique, shingles[prefix_indices], shingles

    def profile_block(block: Block, response: pa.RecordBatch) -> Columns:
        sets = shingle_sets(block.texts, n_words)
        counts = tally.counts(np.concatenate(sets), response)
        counts_per_doc = np.split(
            counts, lengths_to_offsets(list(map(len, sets)))[1:-1]
        )
        return *block.docs.flatten(), *zip(*map(build_profile, sets, counts_per_doc))

    return blocks.map_answered(responses, profile_block, _PROFILE_SCHEMA)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Collapse documents with identical shingle sets into one node.

    A node's `oddness` increases with the fraction of its shingles that are unique in the corpus.
    """
    shared_columns = ("n_shingles", "n_unique", "prefix", "shingles")
    uniqueness_expr = (
        "shiftleft(n_unique * 1000 DIV n_shingles, 53) + (xxhash64(digest) >>> 11)"
    )
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("earliest"),
            F.count("*").alias("n_rows"),
            *[F.first(name).alias(name) for name in shared_columns],
        )
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "oddness": F.expr(uniqueness_expr),
            }
        )
    )


class _SimilarityJoin:
    """Partitions candidate sets into cells for comparison.

    Sets that share a prefix shingle form a bucket, whose hub is the set with the lowest `oddness`.
    Buckets with the same hub share a cell, so a set is shuffled roughly once rather than once per
    shingle. Skewed buckets are split into slices.
    """

    def __init__(
        self, sets: DataFrame, threshold: JaccardThreshold, cell_size: int, store: Store
    ):
        self._sets = sets.drop("digest", "earliest")
        self._threshold = threshold
        self._cell_size = cell_size
        self._store = store
        max_match_size = threshold.reach(
            F.col("n_shingles"), F.col("n_unique") + F.col("at")
        )
        exploded = sets.select("*", F.posexplode("prefix").alias("at", "shingle"))
        self._entries = exploded.withColumn("reach", max_match_size.cast("long"))
        self._buckets = store(
            self._entries.groupBy("shingle")
            .agg(
                F.count("*").alias("n_sets"),
                F.min("n_shingles").alias("smallest"),
                F.max("reach").alias("widest_reach"),
                F.min_by("node", "oddness").alias("hub"),
                self._n_slices().alias("n_slices"),
            )
            .filter("n_sets > 1 AND widest_reach >= smallest")
        )

    def labels(self) -> DataFrame:
        """Compute the connected component labels of the nodes.

        The hub is replicated to every slice, which connects a large group of near duplicates at
        linear cost. Only nodes left outside the hub's component are then compared across slices.
        """
        edges = self._links(self._members(self._buckets), "slice")
        labels = compute_component_labels(edges, self._store)
        skewed_buckets = self._buckets.filter("n_slices > 1")
        if skewed_buckets.isEmpty():
            return labels

        labeled = join_component_labels(
            join_component_labels(self._members(skewed_buckets), labels),
            labels,
            "hub",
            "hub_label",
        )
        member_columns = ["node", "hub", "n_slices", "slice", "is_outside"]
        flagged = labeled.withColumn("is_outside", F.col("label") != F.col("hub_label"))
        skewed_members = self._store(
            flagged.select("shingle", "n_shingles", *member_columns)
        )
        outer_slice_counts = (
            skewed_members.filter("is_outside")
            .groupBy("shingle")
            .agg(self._n_slices().name("n_outer"))
        )
        inner_tiles_expr = "transform(sequence(0, n_outer - 1), at -> array(at, slice))"
        outer_slice_expr = "pmod(xxhash64(node), n_outer)"
        outer_tiles_expr = (
            f"transform(sequence(0, n_slices - 1), at -> array({outer_slice_expr}, at))"
        )
        tiled = (
            skewed_members.join(self._store(outer_slice_counts), "shingle")
            .select(*member_columns, "n_outer")
            .distinct()
            .selectExpr(
                "*",
                f"explode({inner_tiles_expr} || IF(is_outside, {outer_tiles_expr}, array())) AS tile",
            )
        )
        return compute_component_labels(
            edges.union(self._links(tiled, "n_outer", "tile")), self._store
        )

    def link_counts(self) -> DataFrame:
        """Compute n_links per node, counting each pair in its rarest shared shingle's bucket."""
        tiles_expr = "transform(sequence(0, n_slices - 1), other -> sort_array(array(slice, other)))"
        assignments = (
            self._members(self._buckets)
            .groupBy("node", "hub", "n_slices", "slice")
            .agg(F.collect_list("shingle").alias("owned"))
            .selectExpr("*", f"explode({tiles_expr}) AS tile")
            .selectExpr(
                "*",
                "xxhash64(hub, n_slices, tile) AS cell",
                "tile[0] < tile[1] AS is_two",
            )
        )
        count_edges = partial(_count_cell_edges, threshold=self._threshold)
        schema = "node long, n_links long"
        edge_counts = map_small_groups(
            assignments.join(self._sets, "node"), "cell", count_edges, schema
        )
        duplicate_counts = self._sets.selectExpr("node", "n_rows - 1")
        return (
            edge_counts.union(duplicate_counts)
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def _n_slices(self) -> Column:
        min_slices = F.greatest(
            F.sum("n_shingles") / self._cell_size, F.count("*") / _SETS_PER_CELL
        )
        return F.pow(2, F.ceil(F.log2(F.ceil(min_slices)))).cast("long")

    def _members(self, buckets: DataFrame) -> DataFrame:
        """Return the entries that could have a match in their bucket, each assigned a `slice`."""
        return (
            self._entries.join(buckets, "shingle")
            .filter("reach >= smallest AND n_shingles <= widest_reach")
            .withColumn("slice", F.pmod(F.xxhash64("node"), "n_slices"))
        )

    def _links(self, members: DataFrame, *partition_columns: str) -> DataFrame:
        cell = F.xxhash64("hub", "n_slices", *partition_columns).alias("cell")
        assignments = members.select(
            cell, F.explode(F.array("node", "hub")).alias("node")
        ).distinct()
        find_edges = partial(_find_cell_edges, threshold=self._threshold)
        schema = "one long, other long"
        return self._store(
            map_small_groups(
                assignments.join(self._sets, "node"), "cell", find_edges, schema
            )
        )


def _sort_by_cell_and_size(seats: pa.RecordBatch) -> pa.RecordBatch:
    return seats.sort_by([("cell", "ascending"), ("n_shingles", "ascending")])


def _iter_cells(
    seats: pa.RecordBatch, cells: np.ndarray
) -> Iterator[tuple[int, list[CellMember]]]:
    """Yield each cell's starting row offset and its members."""
    scalar_columns = (
        seats[name].to_pylist()
        for name in ("n_shingles", "node", "oddness", "n_unique")
    )
    array_columns = (
        np.split(flat(seats[name]), list_offsets(seats[name])[1:-1])
        for name in ("prefix", "shingles")
    )
    members = list(map(CellMember, *scalar_columns, *array_columns))
    return (
        (start, members[start:end]) for start, end in itertools.pairwise(cells.tolist())
    )


def _find_cell_edges(
    seats: pa.RecordBatch, cells: np.ndarray, threshold: JaccardThreshold
) -> Columns:
    edges = [
        (members[left].node, members[right].node)
        for _, members in _iter_cells(_sort_by_cell_and_size(seats), cells)
        for left, right in find_spanning_edges(members, threshold)
    ]
    return np.array(edges, np.int64).reshape(-1, 2).T


def _count_cell_edges(
    seats: pa.RecordBatch, cells: np.ndarray, threshold: JaccardThreshold
) -> Columns:
    seats = _sort_by_cell_and_size(seats)
    n_rows, slices, is_cross_slice = (
        seats[name].to_pylist() for name in ("n_rows", "slice", "is_two")
    )
    n_links = [0] * len(seats)
    for start, members in _iter_cells(seats, cells):
        owned_shingles = set(
            flat(seats["owned"][start : start + len(members)]).tolist()
        )
        for edge in find_owned_edges(members, owned_shingles, threshold):
            left, right = (start + i for i in edge)
            # A cell covering two slices counts only cross-slice pairs.
            if (slices[left] != slices[right]) == is_cross_slice[start]:
                n_links[left] += n_rows[right]
                n_links[right] += n_rows[left]
    return seats["node"], n_links
