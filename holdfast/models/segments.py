"""Segment members by the content they read, using k-means on their mean text embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, max_by, struct

from holdfast.functions.vectors import to_matrix
from holdfast.models.training import as_vectors, materialize_in_stable_order
from holdfast.programme import SEED
from holdfast.runtime import freeing_shuffles, materialize

SEGMENTS = 8

# Iteration stops once no centre moves further than this. Text embeddings have unit length.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


def content_segments(
    profiles: DataFrame,
    k: int = SEGMENTS,
    seed: int = SEED,
    num_members: int | None = None,
) -> DataFrame:
    """Return each member's `segment` and `squared_distance` from the segment mean.

    Members are weighted equally. All `k` segments are used if there are enough distinct profiles.
    If `num_members` is given, the profiles are materialized once instead of twice.
    """
    points = profiles.select(
        "member_id", "visit_count", col("emb_mean").alias("features")
    )
    if num_members is None:
        points = materialize(points)
        num_members = points.count()
    with freeing_shuffles(points.sparkSession):
        points = materialize_in_stable_order(points, num_members)
    centres = means = np.zeros((0, 0))
    if num_members:
        estimator = KMeans(
            k=k,
            seed=seed,
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            solver="row",
        )
        model = estimator.fit(as_vectors(points))
        centres, means = _fill_empty_segments(
            points, np.array(model.clusterCenters()), k
        )
    assignments = points.withColumn("place", _assign_nearest_centre(centres, means))
    return assignments.select("member_id", "visit_count", "place.*")


def _fill_empty_segments(
    points: DataFrame, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reseed empty clusters, and return the centres and means of the non-empty clusters.

    k-means can return too few clusters when many points are duplicates. Each missing centre is
    seeded at the point furthest from its centre, among clusters with more than one distinct point.
    """
    feature_vector = array_to_vector(col("features"))
    distance_key = struct("place.squared_distance", "member_id")
    while True:
        cluster_stats = (
            points.withColumn("place", _assign_nearest_centre(centres, centres))
            .groupBy("place.segment")
            .agg(
                Summarizer.metrics("mean", "min", "max")
                .summary(feature_vector)
                .alias("spread"),
                F.max(distance_key).alias("remoteness"),
                max_by("features", distance_key).alias("remotest"),
            )
            .collect()
        )
        cluster_stats.sort(key=lambda row: row.segment)
        centres = centres[[row.segment for row in cluster_stats]]
        splittable = [
            row for row in cluster_stats if row.spread["min"] != row.spread["max"]
        ]
        if len(cluster_stats) == k or not splittable:
            return centres, np.array(
                [row.spread["mean"].toArray() for row in cluster_stats]
            )
        centres = np.vstack(
            [centres, max(splittable, key=lambda row: row.remoteness).remotest]
        )


def _assign_nearest_centre(centres: np.ndarray, means: np.ndarray) -> Column:
    """Assign each point to its nearest centre, with its squared distance from the cluster mean."""

    @arrow_udf("segment int, squared_distance double")
    def assign_segments(batch: pa.Array) -> pa.Array:
        points = to_matrix(batch)
        nearest = np.argmin(
            [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0
        )
        distances = ((points - means[nearest]) ** 2).sum(axis=1)
        columns = [nearest.astype(np.int32), distances]
        return pa.StructArray.from_arrays(columns, ["segment", "squared_distance"])

    return assign_segments("features")
