"""Join-based reachability over many directed graphs at once.

An edge table has ``src`` and ``dst`` columns, plus ``keys`` that identify each edge's graph. No
graph has to fit in one task, and depth is unlimited because every loop runs to a fixed point.
Chains are traversed by pointer jumping, which doubles the distance covered in each iteration.

Every join is a sort-merge join. The intermediate tables compress so well that Spark would otherwise
collect and broadcast them in every iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import lookup_join, union_all
from fleetlens.session import materialize

# Converged graphs leave the working set whenever the number of changed labels drops by this factor.
_CONVERGENCE_FACTOR = 8


def shortest_paths(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return every connected ``src`` and ``dst`` pair with its shortest path length in ``hops``.

    Each iteration self-joins the paths, doubling the maximum path length.
    """
    pair_keys = [*keys, "src", "dst"]
    paths = materialize(
        edges.select(*pair_keys).distinct().withColumn("hops", F.lit(1))
    )
    max_hops = 1
    while not (frontier := paths.where(F.col("hops") == max_hops)).isEmpty():
        paths = materialize(
            _min_hops(paths.union(_join_paths(paths, frontier, keys)), keys)
        )
        max_hops *= 2
    return paths


def paths_to_sinks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to each reachable sink ``dst``.

    The search runs backwards from the sinks, one branching node per iteration, and materializes
    only the new frontier.
    """
    pair_keys = [*keys, "src", "dst"]
    contracted = _contract_chains(edges, keys)
    paths = frontier = contracted.where(F.col("exits") == 0).select(*pair_keys, "hops")
    edges_to_branches = contracted.where(F.col("exits") > 1).select(*pair_keys, "hops")
    while not frontier.isEmpty():
        candidates = _min_hops(_join_paths(edges_to_branches, frontier, keys), keys)
        known = _min_hops(paths, keys).withColumnRenamed("hops", "known").hint("merge")
        is_shorter = F.col("known").isNull() | (F.col("hops") < F.col("known"))
        frontier = materialize(
            lookup_join(candidates, known, pair_keys, "left")
            .where(is_shorter)
            .drop("known")
        )
        paths = paths.unionByName(frontier)
    return _min_hops(paths, keys)


def find_cycles(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected ``component``.

    A component is identified by its smallest node. Self-loops are ignored.

    All nodes in a component share the same minimum descendant and minimum ancestor. When those two
    labels are equal, the component is complete. Edges between nodes with different labels cannot
    be on a cycle, so they are dropped and the remaining graph is relabelled.
    """
    components = edges.select(
        *keys, F.col("src").alias("node"), F.col("dst").alias("component")
    )
    components = components.limit(0)
    edges = materialize(
        edges.select(*keys, "src", "dst").where(F.col("src") != F.col("dst"))
    )
    while not (edges := _trim_sources_and_sinks(edges, keys)).isEmpty():
        labels = _min_reachable_nodes(edges, keys)
        for endpoint in ("src", "dst"):
            label_pair = F.struct("ahead", "behind").alias(f"{endpoint}_labels")
            endpoint_labels = labels.select(
                *keys, F.col("node").alias(endpoint), label_pair
            )
            edges = lookup_join(edges, endpoint_labels.hint("merge"), [*keys, endpoint])
        matching_edges = materialize(
            edges.where(F.col("src_labels") == F.col("dst_labels"))
        )
        is_complete = F.col("src_labels.ahead") == F.col("src_labels.behind")
        components = components.union(
            matching_edges.where(is_complete).select(*keys, "src", "src_labels.ahead")
        )
        edges = matching_edges.where(~is_complete).select(*keys, "src", "dst")
    return components.distinct()


def _min_hops(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    return paths.groupBy(*keys, "src", "dst").agg(F.min("hops").alias("hops"))


def _join_paths(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend each path in ``left`` with every path in ``right`` that starts where it ends."""
    suffixes = right.withColumnsRenamed({"src": "via", "hops": "more"}).hint("merge")
    joined = left.withColumnRenamed("dst", "via").join(suffixes, [*keys, "via"])
    return joined.select(
        *keys, "src", "dst", (F.col("hops") + F.col("more")).alias("hops")
    )


def _contract_chains(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend each edge to the first node whose out-degree (``exits``) is not 1, counting ``hops``.

    Any edge that still ends at a node with out-degree 1 leads into a cycle with no exit.
    """
    edges = materialize(edges.select(*keys, "src", "dst").distinct())
    out_degrees = edges.groupBy(*keys, F.col("src").alias("dst")).agg(
        F.count("*").alias("exits")
    )
    with_degrees = lookup_join(edges, out_degrees.hint("merge"), [*keys, "dst"], "left")
    paths = materialize(
        with_degrees.withColumns({"exits": F.zeroifnull("exits"), "hops": F.lit(1)})
    )
    in_chain = F.col("exits") == 1
    previous_count = None
    pending_count = paths.where(in_chain).count()
    while pending_count and pending_count != previous_count:
        suffixes = paths.withColumnsRenamed({"src": "via", "hops": "more"}).hint(
            "merge"
        )
        pending = paths.where(in_chain).withColumnRenamed("dst", "via").drop("exits")
        extended = pending.join(suffixes, [*keys, "via"]).withColumn(
            "hops", F.col("hops") + F.col("more")
        )
        paths = materialize(
            paths.where(~in_chain).union(extended.select(*paths.columns))
        )
        previous_count = pending_count
        pending_count = paths.where(in_chain).count()
    return paths


def _trim_sources_and_sinks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove source and sink nodes, repeating while each pass at least halves the edge count."""
    edge_count = edges.count()
    while edge_count:
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            nodes = edges.select(*keys, F.col(opposite).alias(endpoint)).distinct()
            edges = lookup_join(
                edges, nodes.hint("merge"), [*keys, endpoint], "left_semi"
            )
        edges = materialize(edges)
        previous_count = edge_count
        edge_count = edges.count()
        if 2 * edge_count > previous_count:
            break
    return edges


def _min_reachable_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its minimum descendant (``ahead``) and ancestor (``behind``).

    Both include the node itself. Labels propagate from a node's neighbours and from one reachable
    ``far`` node, whose distance doubles in each iteration. A graph with no label changes has
    converged, so a few deep graphs do not force all the others to be reprocessed.
    """
    direction_keys = [*keys, "forward"]
    node_keys = [*keys, "forward", "node"]
    orientations = [
        F.struct(
            F.lit(forward).alias("forward"),
            F.col(node_col).alias("node"),
            F.col(via_col).alias("via"),
        )
        for forward, node_col, via_col in ((True, "src", "dst"), (False, "dst", "src"))
    ]
    adjacency = edges.select(*keys, F.inline(F.array(*orientations)))
    target_nodes = adjacency.select(*direction_keys, F.col("via").alias("node"))
    labels = materialize(
        adjacency.unionByName(target_nodes, allowMissingColumns=True)
        .groupBy(*node_keys)
        .agg(
            F.least("node", F.min("via")).alias("label"),
            F.coalesce(F.min("via"), "node").alias("far"),
        )
    )
    converged, baseline_count = [], labels.count()
    while True:
        jumps = labels.select(
            *node_keys, F.col("far").alias("via"), F.col("label").alias("before")
        )
        lookups = adjacency.unionByName(jumps, allowMissingColumns=True)
        via_labels = labels.select(
            *direction_keys, F.col("node").alias("via"), "label", "far"
        )
        labels = materialize(
            lookup_join(lookups, via_labels.hint("merge"), [*direction_keys, "via"])
            .groupBy(*node_keys)
            .agg(
                F.least(F.min("label"), F.min("before")).alias("label"),
                F.min(F.when(F.col("before").isNotNull(), F.col("far"))).alias("far"),
                F.min("before").alias("before"),
            )
        )
        changed = labels.where(F.col("label") != F.col("before"))
        if not (changed_count := changed.count()):
            break
        if _CONVERGENCE_FACTOR * changed_count < baseline_count:
            active = changed.select(*direction_keys).distinct().hint("merge")
            baseline_count = changed_count
            converged.append(lookup_join(labels, active, direction_keys, "left_anti"))
            labels = lookup_join(labels, active, direction_keys, "left_semi")
            adjacency = materialize(
                lookup_join(adjacency, active, direction_keys, "left_semi")
            )
    labels = union_all([labels, *converged])
    min_descendant, min_ancestor = (
        F.min(F.when(F.col("forward") == forward, F.col("label")))
        for forward in (True, False)
    )
    return labels.groupBy(*keys, "node").agg(
        min_descendant.alias("ahead"), min_ancestor.alias("behind")
    )
