"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from holdfast.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must be materialized, with `high` > `low`. The iteration count is logarithmic in the
    longest path. Each iteration uses only per-node aggregates and joins, so nodes can have any
    degree.
    """
    high = col("high")
    low = col("low")
    min_neighbor = col("least")
    while True:
        parents = materialize(
            edges.groupBy(high.alias("node")).agg(
                F.min(low).alias("least"), F.max(low).alias("most")
            )
        )
        large_star_edges = materialize(
            edges.join(parents, low == col("node"), "left").select(
                high,
                coalesce(min_neighbor, low).alias("low"),
                min_neighbor.isNotNull().alias("moved"),
            )
        )
        changed_nodes = large_star_edges.where("moved").select(high)
        if not changed_nodes.union(
            parents.where(min_neighbor != col("most")).select("node")
        ).count():
            return parents.select("node", min_neighbor.alias("root"))
        min_neighbors_df = materialize(
            large_star_edges.groupBy(high).agg(F.min(low).alias("least"))
        )
        small_star_edges = large_star_edges.join(min_neighbors_df, "high").select(
            when(low == min_neighbor, high).otherwise(low).alias("high"),
            min_neighbor.alias("low"),
        )
        edges = materialize(small_star_edges.distinct())
