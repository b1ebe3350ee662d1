"""Near-duplicate embedding detection using multiprobe cross-polytope LSH.

Each vector is rotated pseudo-randomly by sign flips and fast Hadamard transforms, then hashed to
the nearest signed axis. Several such hashes identify its home bucket in a hash table. It also
probes the next closest buckets. Within a bucket, one matrix product verifies the *indexed* vectors
(those whose home it is) against the *query* vectors (all that probe it). Each task emits only
per-vector link counts and a spanning forest, so candidate pairs are never shuffled.

A large cluster of nearly identical vectors would still have quadratic cost. However, all vectors
within half the threshold angle of a centre vector form a clique. The links within such a *core* are
counted from its size, and its members are compared only with vectors outside it.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsift.llm.arrays import distinct, flat, list_offsets, to_list_array
from formsift.llm.components import (
    compute_component_labels,
    join_component_labels,
    build_star_forest,
)
from formsift.llm.runtime import Columns, map_partitions, map_small_groups, scratch
from formsift.operators.lookups import join_lookups, checkpoint_with_stats
from formsift.sources.storage import checkpoint

_ROTATION_ROUNDS = 3
_MIN_AXES = 16
_VECTORS_PER_BUCKET = 128
_N_SAMPLE_PAIRS = 2000
_ROUNDING_TOLERANCE = 1e-9
_BUCKET_KEY = ("table", "bucket")


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family of `n_tables` tables, each with `n_hashes` hashes and `n_probes` probes."""

    n_tables: int
    n_hashes: int = 2
    n_probes: int = 3

    @classmethod
    def tuned(
        cls, n_vectors: int, n_dimensions: int, threshold: float, recall: float
    ) -> "CrossPolytopeHash":
        """Choose enough hashes to keep buckets small, and enough tables to reach the target recall.

        The per-table collision probability is estimated from random pairs whose cosine similarity
        equals `threshold`.
        """
        n_dimensions = max(n_dimensions, _MIN_AXES)
        n_buckets = max(n_vectors / _VECTORS_PER_BUCKET, 1)
        single_table = cls(1, max(2, math.ceil(math.log(n_buckets, 2 * n_dimensions))))
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, _N_SAMPLE_PAIRS, n_dimensions)
        )
        left = _unit(left)
        orthogonal = _unit(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left = single_table.probes(left)
        right = single_table.probes(right)
        miss_rate = np.clip(
            1
            - (
                _probes_home_bucket(left, right) | _probes_home_bucket(right, left)
            ).mean(),
            0.001,
            0.999,
        )
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids by vector, table and probe. The first probe is the home bucket."""
        return np.stack(
            [self._probes(vectors, table) for table in range(self.n_tables)], axis=1
        )

    def _probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        n = len(vectors)
        buckets, costs = np.zeros((n, 1), np.int64), np.zeros((n, 1))
        for hash_index in range(self.n_hashes):
            rotated = rotate_vectors(vectors, seed=(table, hash_index))
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (top_coords < 0)
            probe_costs = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2
            buckets = (buckets[:, :, None] * 1_000_003 + vertices[:, None, :]).reshape(
                n, -1
            )
            costs = (costs[:, :, None] + probe_costs[:, None, :]).reshape(n, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets, costs = (
                np.take_along_axis(arr, best, axis=1) for arr in (buckets, costs)
            )
        return buckets.astype(np.int32)


def rotate_vectors(vectors: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Pad vectors to a power of two, then apply rounds of sign flips and Hadamard transforms."""
    size = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_AXES)
    columns = np.zeros((size, len(vectors)), np.float32)
    columns[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng(seed).choice(
        [-1, 1], (_ROTATION_ROUNDS, size, 1)
    ):
        columns *= (signs / math.sqrt(size)).astype(np.float32)
        for level in range(size.bit_length() - 1):
            halves = columns.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return columns.T


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, recall: float = 0.99, tile: int = 1024
) -> DataFrame:
    """Link rows whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns, for each row, `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its
    own). Similarity is verified in double precision, so there are no false positives. A pair at
    the threshold is found with probability `recall`, and closer pairs with higher probability.

    Identical embeddings are deduplicated before comparison, but all their rows are counted,
    including duplicate rows. Embeddings that are null, empty or all zero, or contain a null or
    non-finite value, are never linked; nor are two of different lengths. A row with a null id can
    be linked but is never kept. Other columns are ignored. A bucket with more than `tile` vectors
    is split into tiles that are verified by multiple tasks.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    embedding = F.col("embedding")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(embedding, lambda x: x != 0)
    digest = F.struct(F.xxhash64(embedding), F.xxhash64(F.lit(1), embedding))
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        embedding,
        F.when(is_valid, digest).alias("digest"),
    )
    with scratch(vectors.sparkSession) as store:
        nodes = store(
            keyed_vectors.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("n_rows"),
                F.min("vec_id").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        median_length = F.percentile_approx(F.size("embedding"), 0.5)
        n_nodes, n_dimensions = nodes.agg(F.count("*"), median_length).first()
        family = CrossPolytopeHash.tuned(n_nodes, n_dimensions or 0, threshold, recall)
        hashed = store(_hash_vectors(nodes, family))
        cores = checkpoint_with_stats(
            _assign_cores(_explode_probes(hashed, family), threshold, tile)
        )
        candidates = _assign_cells(
            _explode_probes(join_lookups(hashed, cores.by("node")), family), tile
        )
        verify = functools.partial(
            _verify_candidates, family=family, threshold=threshold
        )
        matches = store(
            map_small_groups(
                candidates, "cell", verify, "one long, other long, n_links long"
            )
        )

        core_edges = cores.table.selectExpr(
            "node AS one", "core AS other", "n_fellows AS n_links"
        )
        matches = matches.unionByName(core_edges)
        edges = matches.filter("one != other").select("one", "other")
        degrees = matches.groupBy(F.col("one").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        members = store(
            join_component_labels(
                nodes.drop("embedding"), compute_component_labels(edges, store)
            )
            .join(degrees, "node", "left")
            .withColumn(
                "n_links", F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1
            )
        )
        components = store(
            members.groupBy("label").agg(F.min("first_id").alias("component_id"))
        )
        node_components = members.join(components, "label")
        component_id = F.coalesce("component_id", "vec_id")
        return checkpoint(
            keyed_vectors.join(node_components, "digest", "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
            )
        )


def _hash_vectors(nodes: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    source = nodes.select("node", "n_rows", "embedding")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in distinct(lengths):
                group = batch.filter(lengths == length)
                probes = family.probes(
                    _unit(flat(group["embedding"]).reshape(-1, length))
                )
                offsets = np.arange(len(group) + 1) * probes[0].size
                yield *group.columns, to_list_array(probes.ravel(), offsets)

    embedding_type = source.schema["embedding"].dataType.simpleString()
    schema = f"node long, n_rows long, embedding {embedding_type}, probes array<int>"
    return map_partitions(source, hash_partition, schema)


def _explode_probes(hashed: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    return hashed.select(
        "*", F.posexplode("probes").alias("visit", "bucket")
    ).withColumns(
        {
            "table": F.expr(f"int(visit DIV {family.n_probes})"),
            "at_home": F.col("visit") % family.n_probes == 0,
        }
    )


def _assign_cores(probes: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Return each core member's `core` and `n_fellows`, the row count of the other members.

    Each oversized bucket contributes a pseudo-random vector as a candidate centre. A vector is
    assigned to the first candidate, in hash order, that is within half the threshold angle.
    """
    candidate = F.struct(F.xxhash64("embedding").alias("turn"), "embedding")
    centres = checkpoint_with_stats(
        probes.groupBy(*_BUCKET_KEY)
        .agg(
            F.count("*").alias("n_visits"),
            F.min_by("node", candidate["turn"]).alias("centre"),
        )
        .filter(F.col("n_visits") > tile)
        .drop("n_visits")
    )
    if not centres.n_rows:
        return probes.limit(0).selectExpr("node", "node AS core", "0L AS n_fellows")

    def normalise(vector: Column) -> Column:
        """Scale to unit length. Accumulating with `hypot` avoids overflow and underflow."""

        def divide_by_norm(norm: Column) -> Column:
            return F.transform(vector, lambda value: value / norm)

        return F.aggregate(
            vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x), divide_by_norm
        )

    oversized = join_lookups(probes, centres.by(*_BUCKET_KEY)).filter(
        "centre IS NOT NULL"
    )
    oversized = oversized.withColumn("embedding", normalise(F.col("embedding")))
    candidates = (
        oversized.filter("node = centre")
        .select("centre", candidate.alias("offer"))
        .distinct()
    )
    products = F.zip_with("embedding", "offer.embedding", lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    members = checkpoint(
        oversized.join(checkpoint(candidates), "centre")
        .filter(cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE)
        .groupBy("node", "n_rows")
        .agg(F.min_by("centre", "offer.turn").alias("core"))
    )
    core_sizes = checkpoint_with_stats(
        members.groupBy("core").agg(F.sum("n_rows").alias("n_in_core"))
    )
    members_with_size = join_lookups(members, core_sizes.by("core"))
    return members_with_size.selectExpr(
        "node", "core", "n_in_core - n_rows AS n_fellows"
    )


def _assign_cells(probes: DataFrame, tile: int) -> DataFrame:
    """Return a row per vector and cell, flagged as indexed (`is_host`), query (`is_guest`) or both.

    A cell is either a whole bucket or, in an oversized bucket, one slice of indexed vectors paired
    with one slice of query vectors. The bucket's main core gets its own slices, with negative ids,
    and no cell pairs two of those.
    """
    sampled_core = F.min_by("core", F.when(F.isnotnull("core"), F.xxhash64("node")))
    oversized = checkpoint_with_stats(
        probes.groupBy(*_BUCKET_KEY)
        .agg(F.count("*").alias("n_visits"), sampled_core.alias("main_core"))
        .filter(F.col("n_visits") > tile)
    )
    payload = ["table", "node", "n_rows", "core", "embedding", "probes"]
    cell_key = [*_BUCKET_KEY, F.size("embedding")]
    if not oversized.n_rows:
        roles = F.col("at_home").alias("is_host"), F.lit(True).alias("is_guest")
        return probes.select(F.xxhash64(*cell_key).alias("cell"), *roles, *payload)

    in_main_core = F.expr("coalesce(core = main_core, false)")
    is_indexed = F.col("at_home")
    probes = join_lookups(probes, oversized.by(*_BUCKET_KEY))
    conditions = {
        "inner_hosts": in_main_core & is_indexed,
        "inner_guests": in_main_core,
        "outer_hosts": ~in_main_core & is_indexed,
        "outer_guests": ~in_main_core,
    }
    n_slices = [
        F.ceil(F.count_if(cond) / tile).alias(name) for name, cond in conditions.items()
    ]
    slice_counts = checkpoint_with_stats(
        probes.filter("n_visits IS NOT NULL").groupBy(*_BUCKET_KEY).agg(*n_slices)
    )

    def assign_slice(role: str) -> Column:
        node_hash = F.shiftrightunsigned(F.xxhash64("node"), 1)
        inner = F.try_mod(node_hash, f"inner_{role}")
        outer = F.try_mod(node_hash, f"outer_{role}")
        return F.when(in_main_core, -1 - inner).otherwise(outer)

    def list_paired_slices(role: str) -> Column:
        first = F.when(in_main_core, 0).otherwise(-F.col(f"inner_{role}"))
        return F.array_remove(
            F.sequence(first, F.col(f"outer_{role}")), F.col(f"outer_{role}")
        )

    index_slice = assign_slice("hosts")
    query_slice = assign_slice("guests")
    index_tiles = F.transform(
        list_paired_slices("guests"), lambda s: F.array(index_slice, s)
    )
    query_tiles = F.transform(
        list_paired_slices("hosts"), lambda s: F.array(s, query_slice)
    )
    index_only_tiles = F.filter(index_tiles, lambda pair: pair[1] != query_slice)
    tiles = F.when(is_indexed, F.concat(index_only_tiles, query_tiles)).otherwise(
        query_tiles
    )
    return (
        join_lookups(probes, slice_counts.by(*_BUCKET_KEY))
        .fillna({name: int(name.startswith("outer")) for name in conditions})
        .withColumn("tile", F.explode(tiles))
        .select(
            F.xxhash64(*cell_key, "tile").alias("cell"),
            (is_indexed & (F.col("tile")[0] == index_slice)).alias("is_host"),
            (F.col("tile")[1] == query_slice).alias("is_guest"),
            *payload,
        )
    )


def _verify_candidates(
    seats: pa.RecordBatch,
    cells: np.ndarray,
    family: CrossPolytopeHash,
    threshold: float,
) -> Columns:
    """Check the candidate pairs in each cell against the cosine similarity threshold.

    Returns link counts as (node, node, n_links) rows and a spanning forest as (node, root, 0) rows.
    """
    nodes, n_rows, tables, is_indexed, is_query = (
        seats[name].to_numpy(zero_copy_only=False)
        for name in ("node", "n_rows", "table", "is_host", "is_guest")
    )
    values = flat(seats["embedding"]).astype(np.float64)
    offsets = list_offsets(seats["embedding"])
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, -np.repeat(exponents, np.diff(offsets)))
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    cores = seats["core"].fill_null(-1).to_numpy()
    cores = np.where(cores < 0, -1 - nodes, cores)
    probes = flat(seats["probes"]).reshape(len(seats), family.n_tables, family.n_probes)

    n_links = np.zeros(len(seats), np.int64)
    forests = [(nodes[:0], nodes[:0])]
    for start, end in itertools.pairwise(cells.tolist()):
        indexed = np.flatnonzero(is_indexed[start:end])
        queries = np.flatnonzero(is_query[start:end])
        if end - start < 2 or not len(indexed):
            continue
        cell_vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        products = cell_vectors[indexed] @ cell_vectors[queries].T
        indexed = indexed + start
        queries = queries + start
        is_match = products / (norms[indexed, None] * norms[queries]) >= threshold
        is_match &= cores[indexed, None] != cores[queries]
        if not is_match.any():
            continue
        # Count each pair once, in the first table that finds it. If that table finds it in both
        # directions, keep the one where the indexed vector has the smaller node id.
        left = probes[indexed, None]
        right = probes[None, queries]
        table = tables[start]
        is_match &= (nodes[indexed, None] < nodes[queries]) | ~_probes_home_bucket(
            left, right, table
        )
        for earlier in range(table):
            is_match &= ~(
                _probes_home_bucket(left, right, earlier)
                | _probes_home_bucket(right, left, earlier)
            )
        src, dst = np.nonzero(is_match)
        if len(src):
            n_links[indexed] += is_match @ n_rows[queries]
            n_links[queries] += n_rows[indexed] @ is_match
            forests.append(build_star_forest(nodes[indexed[src]], nodes[queries[dst]]))
    src, dst = build_star_forest(*map(np.concatenate, zip(*forests)))
    matched = nodes[n_links > 0]
    return (
        np.r_[matched, src],
        np.r_[matched, dst],
        np.r_[n_links[n_links > 0], 0 * src],
    )


def _probes_home_bucket(
    probes: np.ndarray, other_probes: np.ndarray, table: int = 0
) -> np.ndarray:
    """Return whether each vector probes the other vector's home bucket in the given table."""
    home_buckets = other_probes[..., table, 0]
    hits = (probes[..., table, i] == home_buckets for i in range(probes.shape[-1]))
    return functools.reduce(np.logical_or, hits)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
