"""Distributed connected components of an undirected graph, without collecting to the driver."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace node ids in ``node_col`` with component ids. Unmatched nodes keep their own id."""
    lookup_df = components_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_component", node_col)).select(
        *df.columns
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, a member node's id.

    Each iteration merges nodes that share the same minimum-hash neighbour, using a new salt. This
    shrinks even a chain by a constant factor, so the iteration count is logarithmic in the number
    of nodes.
    """
    labels_df = None
    for iteration in count():
        endpoints = F.array("a", "b")
        ranked_endpoints = [
            F.struct(
                F.xxhash64(endpoint, F.lit(iteration)).alias("rank"),
                F.col(endpoint).alias("choice"),
            )
            for endpoint in "ab"
        ]
        candidates_df = edges_df.select(
            F.explode(endpoints).alias("node"), F.least(*ranked_endpoints).alias("best")
        )
        component = F.min_by("best.choice", "best.rank").alias("component")
        merged_df = materialize(candidates_df.groupBy("node").agg(component))
        labels_df = (
            merged_df
            if labels_df is None
            else relabel(labels_df, "component", merged_df)
        )
        remaining_df = relabel(relabel(edges_df, "a", merged_df), "b", merged_df).where(
            F.col("a") != F.col("b")
        )
        canonical_df = remaining_df.select(
            F.array_min(endpoints).alias("a"), F.array_max(endpoints).alias("b")
        )
        edges_df = materialize(canonical_df.distinct())
        if edges_df.isEmpty():
            return materialize(labels_df)
