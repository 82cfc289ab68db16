"""Cluster partner countries, per year, by the mix of product chapters they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.lanes import valued_products
from tradelake.execution import materialize
from tradelake.functions.amounts import exact_sum, round_scaled
from tradelake.functions.products import chapter
from tradelake.vocabulary import EXPORT

NUM_CHAPTERS = 100
BASKETS_PER_TASK = 50_000


def build_baskets(trade: DataFrame) -> DataFrame:
    """Return `total_usd` and a `basket` vector per country and year: the square root of each chapter's share of the total.

    Taking square roots makes the Euclidean distance between baskets proportional to the Hellinger distance.
    """
    exports = valued_products(trade).filter(F.col("flow") == EXPORT)
    by_chapter = exports.groupBy(
        "country",
        F.year("period").alias("year"),
        chapter("product_code").cast("int").alias("chapter"),
    ).agg(exact_sum("fob_usd").alias("usd"))
    by_country_year = by_chapter.groupBy("country", "year").agg(
        exact_sum("usd").alias("total_usd"),
        F.map_from_entries(F.collect_list(F.struct("chapter", "usd"))).alias("mix"),
    )

    def sqrt_share(chapter_number: Column) -> Column:
        # Round so that baskets with the same shares but different totals produce identical vectors.
        return round_scaled(
            F.sqrt(
                F.coalesce(
                    F.try_element_at("mix", chapter_number) / F.col("total_usd"),
                    F.lit(0.0),
                )
            ),
            12,
        )

    basket = F.transform(F.sequence(F.lit(0), F.lit(NUM_CHAPTERS - 1)), sqrt_share)
    return by_country_year.withColumn("basket", basket).drop("mix")


def cluster_baskets(
    trade: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each country-year's k-means `cluster` and its `distance` from the cluster centroid.

    No cluster is empty unless there are fewer distinct baskets than clusters. The result is deterministic
    regardless of how the input is partitioned.
    """
    points = materialize(
        build_baskets(trade).withColumn("features", array_to_vector("basket"))
    )
    num_baskets, num_distinct = points.agg(
        F.count("*"), F.count_distinct(F.xxhash64("basket"))
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters > 1:
        # K-means samples initial centroids by row position, so partitioning and order must depend only on the data.
        # Each initialization step finds a new centroid, and the fit cannot proceed with too few of them.
        repartitioned = points.repartition(
            num_baskets // BASKETS_PER_TASK + 1, "country", "year"
        )
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=100,
            tol=0.0,
            predictionCol="cluster",
        )
        assigned = kmeans.fit(
            repartitioned.sortWithinPartitions("country", "year")
        ).transform(points)
    else:
        assigned = points.withColumn("cluster", F.lit(0))
    return _with_distance(_fill_empty_clusters(assigned, num_clusters)).select(
        "country", "year", "total_usd", "cluster", "distance"
    )


def _with_distance(assigned: DataFrame) -> DataFrame:
    # One centroid per cluster, so the broadcast does not grow with the data.
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "basket", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "cluster").withColumn(
        "distance", distance
    )


def _fill_empty_clusters(assigned: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the basket farthest from its current centroid."""
    non_empty_clusters = {
        cluster for (cluster,) in assigned.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_clusters)) - non_empty_clusters):
        splittable_clusters = (
            assigned.groupBy("cluster")
            .agg((F.min("basket") != F.max("basket")).alias("mixed"))
            .filter("mixed")
        )
        candidates = _with_distance(assigned).join(
            F.broadcast(splittable_clusters), "cluster", "left_semi"
        )
        farthest = (
            candidates.orderBy(F.desc(F.round("distance", 9)), "country", "year")
            .select("basket")
            .first()
        )
        new_cluster = F.when(
            F.col("basket") == F.lit(farthest.basket), empty_cluster
        ).otherwise(F.col("cluster"))
        assigned = assigned.withColumn("cluster", new_cluster)
    return assigned
