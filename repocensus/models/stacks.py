"""Find typical technology stacks by k-means clustering on each repository's language shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.operators.languages import count_files_per_language
from repocensus.scratch import checkpoint_eagerly
from repocensus.sinks.tables import write_table

MAX_CLUSTERS = 8
SEED = 1


def cluster_stacks(
    lines: DataFrame, suffixes: DataFrame, output: str, max_clusters: int = MAX_CLUSTERS
) -> DataFrame:
    """Cluster repositories by their language shares.

    Returns ``repo_id, source_files, cluster_id`` and the Euclidean ``distance`` to the centroid.
    Each cluster's ``repo_count`` and ``mean_shares`` by language are written to ``output``.
    """
    languages = suffixes.select(F.sort_array(F.collect_set("language_name"))).first()[0]
    language_names = F.lit(languages).cast("array<string>")
    file_count = F.col("file_count")
    shares = [
        F.sum(F.when(F.col("language_name") == name, file_count).otherwise(0))
        / F.sum(file_count)
        for name in languages
    ]
    repos = checkpoint_eagerly(
        count_files_per_language(lines, suffixes)
        .groupBy("repo_id")
        .agg(
            F.sum(file_count).alias("source_files"),
            _to_double_array(shares).alias("shares"),
        )
    )
    assignments = _assign_clusters(repos, max_clusters)

    # Recompute the centroids, since the model's lag its final assignments by one iteration.
    centroid = _to_double_array(
        [F.avg(F.col("shares")[i]) for i in range(len(languages))]
    )
    clusters = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("repo_count"),
        F.map_from_arrays(language_names, centroid).alias("mean_shares"),
    )
    squared_diffs = F.zip_with(
        "shares", F.map_values("mean_shares"), lambda x, mean: (x - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # At most ``max_clusters`` rows are broadcast.
    return assignments.join(
        F.broadcast(write_table(clusters, output)), "cluster_id"
    ).select("repo_id", "source_files", "cluster_id", distance.alias("distance"))


def _to_double_array(values: list[Column]) -> Column:
    return F.array(values).cast("array<double>")


def _assign_clusters(repos: DataFrame, max_clusters: int) -> DataFrame:
    if repos.isEmpty():
        return repos.withColumn("cluster_id", F.lit(0))
    points = repos.withColumn("features", array_to_vector(F.col("shares")))
    k_means = KMeans(predictionCol="cluster_id", k=max_clusters, tol=0.01, seed=SEED)
    return k_means.fit(points).transform(points)
