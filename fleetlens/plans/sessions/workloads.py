"""K-means clustering of hosts by session workload."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.sessions.reports import (
    deduplicate_sessions,
    is_active,
    is_idle_in_transaction,
)
from fleetlens.session import cached, materialize, resolve_output_folder
from fleetlens.sinks.versioned import overwrite_table
from fleetlens.sources.landed import read_table

SHARE_COLUMNS = (
    "active_share",
    "idle_share",
    "in_transaction_share",
    "lock_wait_share",
)

_POINTS_PER_PARTITION = 100_000
_SEEDS = range(10)


def compute_workload_shares(sessions: DataFrame) -> DataFrame:
    """Compute each host's fractions of active, idle, idle-in-transaction and blocked sessions."""
    conditions = (
        is_active(),
        F.col("state") == "idle",
        is_idle_in_transaction(),
        F.col("wait_event_type") == "Lock",
    )
    flags = [
        condition.alias(name) for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        deduplicate_sessions(sessions.where(F.col("state").isNotNull()), *flags)
        .groupBy("host")
        .agg(*[(F.count_if(name) / F.count("*")).alias(name) for name in SHARE_COLUMNS])
    )


def fit_centroids(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Fit up to ``num_clusters`` k-means centroids, returned as ``cluster_id`` and ``centre``.

    K-means initialization depends on partitioning and row order. The distinct points are
    repartitioned and sorted by value so that the centroids are deterministic.
    """
    points = shares.groupBy(*SHARE_COLUMNS).count()
    num_points = points.count()
    num_clusters = min(num_clusters, num_points)
    if num_clusters < 2:
        mean = F.array(*map(F.avg, SHARE_COLUMNS)).alias("centre")
        return (
            shares.agg(mean)
            .select(F.lit(0).alias("cluster_id"), "centre")
            .limit(num_clusters)
        )
    training_data = (
        points.repartition(num_points // _POINTS_PER_PARTITION + 2, *SHARE_COLUMNS)
        .sortWithinPartitions(*SHARE_COLUMNS)
        .select(array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "count")
    )
    with cached(training_data):
        for seed in _SEEDS:
            kmeans = KMeans(
                k=num_clusters, seed=seed, weightCol="count", maxIter=100, tol=1e-6
            )
            model = kmeans.fit(training_data)
            # A poor initialization can leave a cluster empty; if so, retry with the next seed.
            if all(model.summary.clusterSizes):
                break
        else:
            raise ValueError(
                f"No start of k-means fills all {num_clusters} clusters; ask for fewer"
            )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return shares.sparkSession.range(1).select(
        F.posexplode(F.lit(centroids)).alias("cluster_id", "centre")
    )


def assign_clusters(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each host the ``cluster_id`` of its nearest centroid."""

    def with_squared_distance(cluster: Column) -> Column:
        deltas = [
            F.col(name) - cluster["centre"][i] for i, name in enumerate(SHARE_COLUMNS)
        ]
        return F.struct(
            sum(delta * delta for delta in deltas),
            cluster["cluster_id"].alias("cluster_id"),
        )

    model = centroids.agg(F.collect_list(F.struct("cluster_id", "centre"))).scalar()
    nearest_id = F.array_min(F.transform("_model", with_squared_distance))["cluster_id"]
    return (
        shares.withColumn("_model", model)
        .withColumn("cluster_id", nearest_id)
        .drop("_model")
    )


def host_workload_clusters(
    spark: SparkSession, source: str, output: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster hosts to distinguish idle, busy, idle-in-transaction and lock-contended workloads.

    The centroids are saved as ``workload_centres`` so :func:`assign_clusters` can label new hosts.
    """
    shares = materialize(
        compute_workload_shares(read_table(spark, source, "session_snapshots"))
    )
    path = f"{resolve_output_folder(spark, output)}/workload_centres"
    return assign_clusters(
        shares, overwrite_table(fit_centroids(shares, clusters), path)
    )
