"""Cluster the daily profiles of generating units into patterns such as base load, solar or evening peaking."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from wattmill.functions.market_time import business_date
from wattmill.operators.frames import struct_of
from wattmill.schema import FACT_GENERATION, TS_COLUMN
from wattmill.session import new_scratch_path
from wattmill.sources.storage import materialize
from wattmill.sources.tables import Tables

logger = logging.getLogger(__name__)

# K-means converges once no centroid moves further than this. Curves have 48 dimensions, each ranging from 0 to 1.
TOLERANCE = 0.02


def build_daily_curves(readings: DataFrame) -> DataFrame:
    """Build a time-ordered ``curve``, scaled to a peak of 1, for each unit and complete day with any output."""
    key = ["asset_id", "day"]
    dated = readings.select(
        "asset_id", business_date(FACT_GENERATION), TS_COLUMN, "generation_kwh"
    )
    window = Window.partitionBy(*key)
    with_stats = dated.withColumns(
        {
            "n_slots": count("*").over(window),
            "peak": F.max("generation_kwh").over(window),
        }
    )
    # Filter on slot count before collect_list, so that no array is longer than a complete day.
    complete_days = with_stats.filter(
        (col("n_slots") == FACT_GENERATION.steps_per_day) & (col("peak") > 0)
    )
    point = struct_of(time=col(TS_COLUMN), level=col("generation_kwh") / col("peak"))
    return complete_days.groupBy(*key).agg(
        sort_array(collect_list(point))["level"].alias("curve")
    )


def assign_nearest_cluster(curves: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each new curve to the nearest saved centroid, returning its ``cluster_no`` and ``sq_distance``."""
    centroid_array = centroids.select(
        collect_list(struct("cluster_no", "centre"))
    ).scalar()
    distances = transform(
        "patterns",
        lambda c: struct_of(
            sq_distance=_squared_distance(c["centre"]), cluster_no=c["cluster_no"]
        ),
    )
    nearest = curves.withColumn("patterns", centroid_array).withColumn(
        "nearest", array_min(distances)
    )
    return nearest.select(
        "asset_id", "day", "nearest.cluster_no", "nearest.sq_distance"
    )


def unit_profile_clusters(
    spark: SparkSession,
    location: str,
    n_clusters: int = 8,
    seed: int = 1,
    max_iterations: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Cluster all daily curves with k-means, returning each curve's cluster and squared distance to its centroid.

    The centroids are written to ``output``/centres, for use with `assign_nearest_cluster`. A warning is logged if
    training reaches ``max_iterations``.
    """
    output = output or new_scratch_path(spark, "profile-clusters")
    curves = materialize(
        build_daily_curves(Tables(spark, location).read(FACT_GENERATION)),
        f"{output}/curves",
    )
    points = curves.withColumn("features", array_to_vector("curve"))
    if curves.isEmpty():
        assigned = points.withColumn("cluster_no", lit(0))
    else:
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=max_iterations,
            tol=TOLERANCE,
            predictionCol="cluster_no",
        )
        model = k_means.fit(points)
        if model.summary.numIter >= max_iterations:
            logger.warning(
                "k-means was stopped after %d iterations; raise max_iterations to go on",
                max_iterations,
            )
        assigned = model.transform(points)
    # The fitted centroids lag one assignment step behind, so recompute them from the final assignments.
    means = assigned.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    centroids = materialize(means, f"{output}/centres")
    sq_distance = _squared_distance(col("centre")).alias("sq_distance")
    return assigned.join(broadcast(centroids), "cluster_no").select(
        "asset_id", "day", "cluster_no", sq_distance
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("curve", centroid, lambda x, mean: (x - mean) * (x - mean))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
