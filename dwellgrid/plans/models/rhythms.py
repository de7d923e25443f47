"""Clustering of cells into area types by their distribution of presence over the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellgrid.functions.dayparts import DAY_PARTS
from dwellgrid.operators.ranking import with_global_row_number
from dwellgrid.plans.mobility.counts import load_presence_counts
from dwellgrid.plans.presence.profiles import sum_by_day_part
from dwellgrid.sources.addresses import Inputs
from dwellgrid.sources.scratch import materialise, materialise_with_metric

N_CLUSTERS = 5

SHARE_COLUMNS = [part.column for part in DAY_PARTS]

# Keep the lowest-cost of several runs; try more seeds only if none converged without empty clusters.
_N_STARTS = 3
_MAX_STARTS = 12
_MAX_ITERATIONS = 200
_MIN_PARTITIONS = 4
_PROFILES_PER_PARTITION = 200_000


def build_temporal_profiles(counts: DataFrame) -> DataFrame:
    """Compute each day part's share of a cell's total presence."""
    total = sum(map(F.col, SHARE_COLUMNS))
    day_part_totals = sum_by_day_part(counts, "grid_id")
    return day_part_totals.withColumns(
        {name: F.col(name) / total for name in SHARE_COLUMNS}
    )


def cluster_temporal_profiles(cells: DataFrame, n_clusters: int) -> DataFrame:
    """Add a zero-based k-means ``cluster`` label to each cell's profile."""
    cells = materialise(cells)
    profiles, n_profiles = materialise_with_metric(
        cells.groupBy(*SHARE_COLUMNS).count(), F.count("*")
    )
    if n_profiles > n_clusters:
        labelled = _fit_k_means(profiles, n_profiles, n_clusters)
    else:
        numbered = with_global_row_number(profiles, "place", *map(F.asc, SHARE_COLUMNS))
        labelled = numbered.withColumn("cluster", (F.col("place") - 1).cast("int"))
    return cells.join(labelled, SHARE_COLUMNS).select(*cells.columns, "cluster")


def _fit_k_means(profiles: DataFrame, n_profiles: int, n_clusters: int) -> DataFrame:
    # Seeded initialisation depends on partitioning and row order, so derive both from the data only.
    n_partitions = _MIN_PARTITIONS + n_profiles // _PROFILES_PER_PARTITION
    features = (
        profiles.repartition(n_partitions, *SHARE_COLUMNS)
        .sortWithinPartitions(*SHARE_COLUMNS)
        .withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    )
    k_means = KMeans(
        k=n_clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=_MAX_ITERATIONS,
    )
    valid_models = []
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(features)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            valid_models.append(model)
        if valid_models and seed + 1 >= _N_STARTS:
            return min(valid_models, key=lambda m: m.summary.trainingCost).transform(
                features
            )
    raise RuntimeError(
        f"none of {_MAX_STARTS} starts of k-means settled with every cluster used"
    )


def cell_rhythm_clusters(
    spark: SparkSession, inputs: Inputs, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster cells into area types, such as residential or office, by their temporal profile.

    Each cell's profile is returned with its cluster, so that the clusters can be interpreted.
    """
    return cluster_temporal_profiles(
        build_temporal_profiles(load_presence_counts(spark, inputs)), n_clusters
    )
