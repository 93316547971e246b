"""K-means over the sparse content vectors.

Centroids are stored as a ``cluster_id, term, weight`` table, so the vocabulary can be of any size.
Movies with identical vectors are deduplicated into one group, weighted by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

from matinee.operators.content_index import ContentIndex
from matinee.operators.ranking import top_k
from matinee.scratch import materialize, materialize_with_metrics, release

# Fitting stops once at most this fraction of the movies would be reassigned to a closer centroid.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Clustering:
    """Centroids, and each movie's ``cluster_id`` and squared ``distance`` to its centroid."""

    centres: DataFrame
    movies: DataFrame

    def strongest_terms(self, top_n: int) -> DataFrame:
        return top_k(self.centres, ["cluster_id"], "weight", "term", top_n)


def fit_kmeans(index: ContentIndex, n_clusters: int) -> Clustering:
    """Run Lloyd's algorithm, seeded with the most frequent documents.

    Movies without terms are not assigned to a cluster.
    """
    vectors = index.vectors
    groups = materialize(
        index.groups.join(vectors.select("group_id").distinct(), "group_id")
    )
    seeds = groups.orderBy(desc("group_size"), xxhash64("group_id")).take(n_clusters)
    seed_position = array_position(
        lit([row.group_id for row in seeds]).cast("array<bigint>"), col("group_id")
    )
    assignments = groups.withColumn(
        "cluster_id", when(seed_position > 0, seed_position - 1).cast("int")
    )

    previous_dfs: list[DataFrame] = []
    for _ in range(MAX_ITERATIONS):
        centroids = _compute_centroids(vectors, assignments)
        has_closer_centroid = col("distance") > col("closest.distance") + 1e-9
        with_distances, metrics = materialize_with_metrics(
            _with_centroid_distances(vectors, assignments, centroids),
            total=F.sum("group_size"),
            unassigned=count_if(col("cluster_id").isNull()),
            misplaced=F.sum(when(has_closer_centroid, col("group_size"))),
        )
        release(*previous_dfs)
        n_misplaced = metrics["misplaced"] or 0
        n_movies = metrics["total"] or 0
        if (
            not metrics["unassigned"]
            and n_misplaced <= CONVERGENCE_TOLERANCE * n_movies
        ):
            members = index.members.join(with_distances, "group_id", "left")
            distance = F.abs("distance").alias("distance")
            return Clustering(
                centroids, members.select("movie_id", "cluster_id", distance)
            )
        assignments = with_distances.select(
            "group_id", "group_size", "closest.cluster_id"
        )
        previous_dfs = [centroids, with_distances]
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} iterations.")


def _compute_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.sum("group_size").alias("n_movies")
    )
    return materialize(
        vectors.join(assignments, "group_id")
        .groupBy("cluster_id", "term")
        .agg(F.sum(col("weight") * col("group_size")).alias("total"))
        .join(
            broadcast(cluster_sizes), "cluster_id"
        )  # Safe to broadcast: one row per cluster.
        .select("cluster_id", "term", (col("total") / col("n_movies")).alias("weight"))
    )


def _with_centroid_distances(
    vectors: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add each group's squared ``distance`` to its assigned centroid, and its ``closest`` one."""
    squared_norms = dict(
        centroids.groupBy("cluster_id")
        .agg(F.sum(col("weight") * col("weight")))
        .collect()
    ) or {0: 0.0}
    product = col("weight") * col("centre")
    dot_products = (
        vectors.join(centroids.toDF("of", "term", "centre"), "term")
        .groupBy("group_id", "of")
        .agg(F.sum(product).alias("dot"))
        .groupBy("group_id")
        .agg(map_from_entries(collect_list(struct("of", "dot"))).alias("dots"))
    )
    distances = transform_values(
        map_from_arrays(lit(list(squared_norms)), lit(list(squared_norms.values()))),
        lambda cluster_id, squared_norm: 1
        + squared_norm
        - 2 * coalesce(try_element_at("dots", cluster_id), lit(0.0)),
    )
    candidates = transform(
        map_entries("distances"),
        lambda entry: struct(
            entry.value.alias("distance"), entry.key.alias("cluster_id")
        ),
    )
    return (
        assignments.join(dot_products, "group_id", "left")
        .withColumn("distances", distances)
        .select(
            *assignments.columns,
            try_element_at("distances", "cluster_id").alias("distance"),
            array_min(candidates).alias("closest"),
        )
    )
