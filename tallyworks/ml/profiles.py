"""K-means clustering of districts by party vote share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, when

from tallyworks.ml.training_set import SEED, get_training_partition_count
from tallyworks.operators.frames import collect_distinct_values, local_frame
from tallyworks.operators.joins import join_lookup
from tallyworks.session import map_concurrently
from tallyworks.storage import checkpoint

NUM_RESTARTS = 8
MAX_ITERATIONS = 300


def cluster_districts(
    results: DataFrame, n_clusters: int, seed: int = SEED
) -> DataFrame:
    """Return each district's ``cluster`` and its ``squared_distance`` to the cluster centroid.

    ``results`` holds the party results of one round. K-means runs concurrently with several
    seeds, and the best fit is kept.
    """
    spark = results.sparkSession
    parties = collect_distinct_values(results, "party_label")
    if not parties:
        return local_frame(
            spark, [], "district_code bigint, cluster int, squared_distance double"
        )

    share_exprs = (
        F.sum(when(col("party_label") == party, col("vote_share")).otherwise(0.0))
        for party in parties
    )
    # Partition and sort by key so initialization is deterministic for a seed and partition count.
    profiles = checkpoint(
        results.repartition(get_training_partition_count(spark), "district_code")
        .groupBy("district_code")
        .agg(array(*share_exprs).alias("profile"))
        .sortWithinPartitions("district_code")
    )
    assignments = _assign_clusters(profiles, n_clusters, seed)

    centroids = assignments.groupBy("cluster").agg(
        array(*(avg(col("profile")[i]) for i in range(len(parties)))).alias("mean")
    )
    distance_sql = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in range(len(parties))
    )
    return join_lookup(assignments, centroids, "cluster").selectExpr(
        "district_code", "cluster", f"{distance_sql} AS squared_distance"
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    distinct_profiles = (
        profiles.select("profile").distinct().limit(n_clusters + 1).collect()
    )
    if len(distinct_profiles) <= n_clusters:
        centroids = array(*(lit(profile) for (profile,) in sorted(distinct_profiles)))
        cluster_id = array_position(centroids, col("profile")) - 1
        return profiles.withColumn("cluster", cluster_id.cast("int"))

    vectors = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed_offset: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, predictionCol="cluster", maxIter=MAX_ITERATIONS, tol=1e-6
        )
        return kmeans.setSeed(seed + seed_offset).fit(vectors)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        # Round the cost so floating-point summation order cannot reorder equally good models.
        return n_clusters - n_nonempty, float(f"{model.summary.trainingCost:.9g}")

    best = min(
        map_concurrently(profiles.sparkSession, fit, range(NUM_RESTARTS)),
        key=ranking_key,
    )
    return best.transform(vectors).drop("features")
