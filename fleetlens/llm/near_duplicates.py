"""Near-duplicate clustering with ProbMinHash LSH and exact verification.

Two texts are linked if they share a band and the probability Jaccard similarity of their weighted
shingles meets the threshold. A class is a connected component of the resulting graph. Bucket size
is unbounded, and candidate pairs are never materialised:

1. Identical texts are deduplicated into a single node.
2. Each node is compared with its top bucket centres. This resolves large clusters of near
   duplicates in linear time.
3. Nodes still outside the class of a bucket's centre are compared with every member of the bucket.
   In large groups, such as those caused by boilerplate, an exact upper bound first prunes nodes
   that have too little overlap with other classes.

Comparisons run in tiles of bounded size, which return only the links that merge two classes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.batches import with_kernel_columns, flat_map_kernel
from fleetlens.llm.components import connected_components, relabel
from fleetlens.llm.corpus import pack_rows, row_key, text_of, unpack_rows
from fleetlens.llm.probminhash import (
    ROUNDING_TOLERANCE,
    ShingleBags,
    compute_signatures,
    spanning_links,
)
from fleetlens.operators.joins import lookup_join
from fleetlens.session import materialize

_MAX_CENTRE_ATTEMPTS = 2
_MAX_UNFILTERED_TILES = 4
_BYTES_PER_TEXT = 256
_FIRST_ROW_KEY = ["id", "md5"]
_MEMBER_COLUMNS = ["group", "node", "class", "cost", "is_probe"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s**rows)**bands. With the defaults
    this is 5e-6 at the threshold and 6e-9 at 0.85. ``tile_bytes`` does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    rows: int = 6
    tile_bytes: int = 2**19


def _band_keys(settings: SimilarityConfig, texts: pa.Array) -> list[pa.Array]:
    signatures = compute_signatures(
        ShingleBags(texts, settings.shingle_words), settings.bands * settings.rows
    )
    salted = signatures + arrays.GOLDEN_GAMMA * np.arange(
        signatures.shape[1], dtype=np.uint64
    )
    keys = arrays.mix64(salted).reshape(-1, settings.rows).sum(axis=1)
    return [
        arrays.to_list_array(
            keys.view(np.int64), settings.bands * np.arange(len(texts) + 1)
        )
    ]


def _list_shingles(
    settings: SimilarityConfig, texts: pa.Array, *carried: pa.Array
) -> list:
    bags = ShingleBags(texts, settings.shingle_words)
    return [
        *(column.take(bags.owners) for column in carried),
        bags.hashes,
        bags.weights,
    ]


def _compare_tiles(
    settings: SimilarityConfig, tiles: pa.Array, member_lists: pa.Array
) -> np.ndarray:
    tile_ids, members = arrays.flatten_struct_lists(member_lists)
    texts = arrays.from_bytes(
        arrays.to_bytes(tiles)[0], arrays.lengths_to_bounds(members["bytes"])
    )
    bags = ShingleBags(texts, settings.shingle_words)
    links = []
    for start, end in pairwise(arrays.run_bounds(tile_ids)):
        classes = members["class"][start:end]
        is_probe = members["is_probe"][start:end]
        links += spanning_links(
            bags, range(start, end), classes, is_probe, settings.threshold
        )
    return np.array(links, np.int64).reshape(-1, 2).T


def _identity_columns() -> list[Column]:
    return [row_key()[0], F.unhex(F.md5(text_of())).alias("md5")]


def _build_nodes(docs: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with its minimum id, ``copies`` and LSH ``buckets``."""
    cost = F.least(
        F.octet_length(text_of()) + _BYTES_PER_TEXT, F.lit(settings.tile_bytes)
    )
    keyed_df = docs.select("doc_id", "text", *_identity_columns(), cost.alias("cost"))
    banded_df = with_kernel_columns(
        keyed_df, partial(_band_keys, settings), "buckets array<long>", text_of()
    )
    deduplicated_df = banded_df.groupBy("md5").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("cost").alias("cost"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(
        deduplicated_df.select(
            "*", row_key()[0], F.monotonically_increasing_id().alias("node")
        )
    )


def _assign_bucket_centres(nodes_df: DataFrame) -> DataFrame:
    """Pair each node with the ``centre`` of each of its shared buckets, counting ``bands`` per pair.

    A bucket's centre is the member that appears in the most shared buckets, typically the original
    among its edited copies.
    """
    exploded_df = nodes_df.select("node", "cost", F.explode("buckets").alias("bucket"))
    shared_buckets_df = (
        exploded_df.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    )
    rank = F.struct(F.count("*").over(Window.partitionBy("node")), "node")
    members_df = materialize(
        lookup_join(exploded_df, shared_buckets_df, ["bucket"], "left_semi").withColumn(
            "rank", rank
        )
    )
    centres_df = members_df.groupBy("bucket").agg(F.max("rank")["node"].alias("centre"))
    pairs = lookup_join(members_df, centres_df, ["bucket"], "left").groupBy(
        "node", "cost", "centre"
    )
    return materialize(pairs.agg(F.count("*").alias("bands")))


def _get_node_texts(
    candidates_df: DataFrame, nodes_df: DataFrame, docs: DataFrame
) -> DataFrame:
    node_keys_df = nodes_df.select("node", *_FIRST_ROW_KEY).join(
        candidates_df, "node", "left_semi"
    )
    matched_df = docs.select(*_identity_columns(), text_of().alias("text")).join(
        node_keys_df, _FIRST_ROW_KEY
    )
    return materialize(matched_df.dropDuplicates(_FIRST_ROW_KEY).select("node", "text"))


def _compute_grid_sizes(members_df: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Compute the tile grid ``height`` (probes) and ``width`` (members) for groups with a probe."""
    height, width = (
        F.ceil(F.sum(cost) / settings.tile_bytes)
        for cost in (F.when(F.col("is_probe"), F.col("cost")), F.col("cost"))
    )
    grids_df = members_df.groupBy("group").agg(
        height.alias("height"), width.alias("width")
    )
    return grids_df.where(F.col("height") > 0)


def _find_similarity_links(
    members_df: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with all its members and link the classes of similar pairs."""

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    node_row, node_column = (
        F.pmod(F.xxhash64("node"), dim) for dim in ("height", "width")
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("height") - 1),
        lambda row: make_tile(row, node_column),
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda column: make_tile(node_row, column),
    )
    assigned_tiles = F.when(
        F.col("is_probe"),
        F.concat(
            row_tiles, F.array_remove(column_tiles, make_tile(node_row, node_column))
        ),
    ).otherwise(column_tiles)
    replicated_df = (
        lookup_join(members_df, _compute_grid_sizes(members_df, settings), ["group"])
        .select("*", F.inline(assigned_tiles))
        .withColumn("is_probe", F.col("is_probe") & (F.col("row") == node_row))
        .join(texts, "node")
    )
    member = F.struct(
        "class", "is_probe", F.octet_length("text").alias("bytes"), "text"
    )
    tiles_df = replicated_df.groupBy("group", "row", "column").agg(
        F.collect_list(member).alias("members")
    )
    concatenated_text = F.array_join("members.text", "")
    metadata = F.transform("members", lambda m: m.dropFields("text"))
    kernel = partial(_compare_tiles, settings)
    return materialize(
        flat_map_kernel(tiles_df, kernel, "a long, b long", concatenated_text, metadata)
    )


def _group_by_centre(centres_df: DataFrame) -> DataFrame:
    """Group nodes with the centres they share the most bands with, using each centre as the probe."""
    rank_window = Window.partitionBy("node").orderBy(F.desc("bands"), "centre")
    top_centres_df = (
        centres_df.where(F.col("node") != F.col("centre"))
        .withColumn("choice", F.row_number().over(rank_window))
        .where(F.col("choice") <= _MAX_CENTRE_ATTEMPTS)
    )
    members_df = top_centres_df.select("centre", "node", "node", "cost", F.lit(False))
    centre_costs_df = top_centres_df.groupBy("centre").agg(F.max("cost").alias("cost"))
    probes_df = centre_costs_df.select(
        "centre", "centre", "centre", "cost", F.lit(True)
    )
    return materialize(
        members_df.toDF(*_MEMBER_COLUMNS).union(probes_df.toDF(*_MEMBER_COLUMNS))
    )


def _unresolved_groups(centres_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Group buckets by the class of their centre, marking members of other classes as probes."""
    renamed_df = centres_df.select(
        F.col("centre").alias("group"), "node", F.col("node").alias("class"), "cost"
    )
    members_df = relabel(
        relabel(renamed_df, "class", classes_df), "group", classes_df
    ).distinct()
    return materialize(
        members_df.withColumn("is_probe", F.col("class") != F.col("group"))
    )


def _prune_candidates(
    members_df: DataFrame, texts: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Prune members of large groups that cannot match any member of another class.

    Similarity is bounded above by the fraction of either text's weight in shared shingles.
    """
    large_groups_df = _compute_grid_sizes(members_df, settings).where(
        F.col("height") > _MAX_UNFILTERED_TILES
    )
    if large_groups_df.isEmpty():
        return members_df
    candidates_df = lookup_join(
        members_df, large_groups_df, ["group"], "left_semi"
    ).join(texts, "node")
    schema = "group long, node long, class long, shingle long, weight double"
    kernel = partial(_list_shingles, settings)
    shingles_df = materialize(
        flat_map_kernel(candidates_df, kernel, schema, "text", "group", "node", "class")
    )
    class_overlap_df = shingles_df.groupBy("group", "shingle").agg(
        (F.min("class") < F.max("class")).alias("wide")
    )
    unshared_df = lookup_join(
        shingles_df, class_overlap_df.where("wide"), ["group", "shingle"], "left_anti"
    )
    unshared_weights_df = unshared_df.groupBy("group", "node").agg(
        F.sum("weight").alias("private")
    )
    below_threshold_df = unshared_weights_df.where(
        1 - F.col("private") < settings.threshold - 2 * ROUNDING_TOLERANCE
    )
    return materialize(
        members_df.join(below_threshold_df, ["group", "node"], "left_anti")
    )


def _cluster_texts(docs: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Return each distinct text's first row key, class, and whether it represents that class."""
    nodes_df = _build_nodes(docs, settings)
    centres_df = _assign_bucket_centres(nodes_df)
    texts = _get_node_texts(centres_df, nodes_df, docs)
    initial_classes_df = connected_components(
        _find_similarity_links(_group_by_centre(centres_df), texts, settings)
    )
    unresolved_df = _prune_candidates(
        _unresolved_groups(centres_df, initial_classes_df), texts, settings
    )
    merged_classes_df = connected_components(
        _find_similarity_links(unresolved_df, texts, settings)
    )
    singletons_df = nodes_df.select(
        *_FIRST_ROW_KEY, "doc_id", "copies", F.col("node").alias("class")
    )
    labelled_df = materialize(
        relabel(
            relabel(singletons_df, "class", initial_classes_df),
            "class",
            merged_classes_df,
        )
    )
    classes_df = labelled_df.groupBy("class").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(F.struct(F.isnull("doc_id"), *_FIRST_ROW_KEY))["md5"].alias("kept_md5"),
    )
    is_representative = (F.col("md5") == F.col("kept_md5")).alias("is_kept")
    joined_df = lookup_join(labelled_df, classes_df, ["class"], "left")
    return joined_df.select(
        *_FIRST_ROW_KEY, "class_id", "class_size", is_representative
    )


def near_duplicate_classes(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its class) and ``class_size``.

    The threshold is inclusive. Null, empty and blank texts form one class, and a text shorter than
    a shingle only matches texts with the same words. Duplicate rows count towards the class size.
    ``class_id`` is null if every id in the class is null. All other input columns are dropped.
    """
    classes_df = _cluster_texts(docs, settings)
    joined_df = docs.select("doc_id", _identity_columns()[1]).join(
        classes_df, "md5", "left"
    )
    return joined_df.select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class: the lowest id (nulls last), breaking ties by text hash."""
    representatives_df = (
        _cluster_texts(docs, settings).where("is_kept").select(*_FIRST_ROW_KEY)
    )
    packed_df = pack_rows(docs, *_identity_columns()).dropDuplicates(_FIRST_ROW_KEY)
    return unpack_rows(packed_df.join(representatives_df, _FIRST_ROW_KEY))
