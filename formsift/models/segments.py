"""Cluster item sets into segments with MLlib's k-means."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.functions.items import SET_TYPE, ItemLayout
from formsift.functions.sql import constant
from formsift.operators.lookups import checkpoint_with_stats


@dataclass(frozen=True)
class Segment:
    """A segment's row count and the share of its rows containing each item."""

    size: int
    shares: Mapping[str, float]


def cluster_item_sets(
    df: DataFrame,
    layout: ItemLayout,
    n_segments: int,
    max_iter: int = 10,
    seed: int = 7,
) -> tuple[DataFrame, dict[int, Segment]]:
    """Cluster rows by the packed `items` column. Materialize `df` first, as it is read twice.

    Adds `segment` and `distance`, the squared distance to the segment's centroid. Identical sets
    share a segment, and no segment is left empty if there are enough distinct sets. K-means runs on
    the distinct sets, weighted by row count, since there are far fewer of them than rows.
    """

    def with_vectors(items_df: DataFrame) -> DataFrame:
        return items_df.withColumn(
            "vector", array_to_vector(layout.indicators("items"))
        )

    distinct_sets = checkpoint_with_stats(df.groupBy("items").count())
    n_segments = min(n_segments, distinct_sets.n_rows)
    if n_segments > 1:
        model = KMeans(
            featuresCol="vector",
            predictionCol="segment",
            weightCol="count",
            k=n_segments,
            initMode="random",
            maxIter=max_iter,
            seed=seed,
        ).fit(with_vectors(distinct_sets.table))
        assigned_df = model.transform(with_vectors(df)).drop("vector")
    else:
        assigned_df = df.withColumn("segment", F.lit(0))

    while True:
        segments = _summarize_segments(assigned_df, layout)
        distances_df = _with_distance(assigned_df, layout, segments)
        if len(segments) == n_segments:
            return distances_df, segments
        # K-means left a segment empty. Assign it the set that is farthest from its centroid.
        empty_segment = min(set(range(n_segments)) - set(segments))
        farthest = distances_df.orderBy(F.desc("distance"), "items").first()["items"]
        reassignment = F.when(
            F.col("items") == constant(farthest, SET_TYPE), empty_segment
        )
        assigned_df = assigned_df.withColumn(
            "segment", reassignment.otherwise(F.col("segment"))
        )


def _summarize_segments(
    assigned_df: DataFrame, layout: ItemLayout
) -> dict[int, Segment]:
    totals = assigned_df.groupBy("segment").agg(
        F.count("*"), layout.counts_agg("items")
    )
    return {
        segment: Segment(
            size, {name: n / size for name, n in zip(layout.names, counts)}
        )
        for segment, size, counts in sorted(totals.collect())
    }


def _with_distance(
    assigned_df: DataFrame, layout: ItemLayout, segments: Mapping[int, Segment]
) -> DataFrame:
    shares = {
        segment_id: list(segment.shares.values())
        for segment_id, segment in segments.items()
    }
    centroids = [
        shares.get(segment_id) for segment_id in range(max(segments, default=0) + 1)
    ]
    return (
        assigned_df.withColumn(
            "_mean", constant(centroids, "array<array<double>>")[F.col("segment")]
        )
        .withColumn("distance", layout.squared_distance("items", "_mean"))
        .drop("_mean")
    )
