"""Clustering and PCA of daily occupancy profiles, and per-station trend estimation."""

from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from docklens.analytics.patterns import daily_means
from docklens.functions import station
from docklens.functions.clock import (
    DAY,
    hour_of_day,
    timestamp_lit,
    interval_no,
    is_weekend,
)
from docklens.models.fitting import root_mean_square
from docklens.operators.frames import create_literal_df
from docklens.operators.keyed import broadcast_if_small
from docklens.schemas import DOUBLE, INT, LONG, schema
from docklens.sources.scratch import materialize
from docklens.sources.tables import OverwriteTable

HOURS = range(24)

CENTROIDS_SCHEMA = schema(cluster_id=INT, stations=LONG, centre=ArrayType(DOUBLE))


def build_station_profiles(snapshots: DataFrame) -> DataFrame:
    """Return each station's mean fill by UTC hour of day, dropping stations missing any hour."""
    return (
        snapshots.filter(F.col("capacity") > 0)
        .groupBy("station_code", hour_of_day().alias("hour"))
        .agg(F.avg(station.fill()).alias("fill"))
        .groupBy("station_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "fill")))["fill"].alias(
                "profile"
            )
        )
        .filter(F.size("profile") == len(HOURS))
    )


def _build_profile_vectors(snapshots: DataFrame) -> DataFrame:
    return materialize(build_station_profiles(snapshots)).withColumn(
        "features", array_to_vector("profile")
    )


def _count_distinct_profiles(profiles: DataFrame) -> int:
    """Count distinct profiles, ignoring floating-point noise caused by summation order."""
    rounded = F.transform("profile", lambda fill: F.round(fill, 12))
    return profiles.select(rounded).distinct().count()


def cluster_stations(
    snapshots: DataFrame,
    centroids_table: OverwriteTable,
    num_clusters: int = 5,
    num_runs: int = 2,
) -> DataFrame:
    """Cluster station profiles with k-means and write the centroids to ``centroids_table``.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` random
    initializations is kept.
    """
    profiles = _build_profile_vectors(snapshots)
    # Spark's k-means fails if initialization yields fewer than k centroids. Cap k at the number
    # of distinct profiles and run one initialization step per cluster.
    num_clusters = min(num_clusters, _count_distinct_profiles(profiles))
    if num_clusters < 2:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            predictionCol="cluster_id",
        )
        models = (
            k_means.fit(profiles, {k_means.seed: seed}) for seed in range(num_runs)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS])
    centroids_table.replace(
        assignments.groupBy("cluster_id").agg(
            F.count("*").alias("stations"), centroid.alias("centre")
        )
    )
    squared_diffs = (
        F.pow(F.col("profile")[hour] - F.col("centre")[hour], 2) for hour in HOURS
    )
    return assignments.join(
        broadcast_if_small(centroids_table.read(), num_clusters), "cluster_id"
    ).select(
        "station_code",
        "profile",
        "cluster_id",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )


def compute_principal_components(
    snapshots: DataFrame, num_components: int = 3
) -> DataFrame:
    """Run PCA on the profiles, orienting each component so its largest loading is positive.

    Returns no rows unless there are more distinct profiles than ``num_components``.
    """
    profiles = _build_profile_vectors(snapshots)
    rows = []
    if _count_distinct_profiles(profiles) > num_components:
        model = PCA(k=num_components, inputCol="features").fit(profiles)
        for index, loadings in enumerate(model.pc.toArray().T):
            oriented_loadings = loadings * np.sign(
                loadings[np.abs(loadings).round(12).argmax()]
            )
            explained_variance = float(model.explainedVariance[index])
            rows += [
                (index + 1, hour, float(oriented_loadings[hour]), explained_variance)
                for hour in HOURS
            ]
    output_schema = (
        "component_no int, hour_of_day int, loading double, explained_share double"
    )
    return create_literal_df(snapshots.sparkSession, rows, output_schema)


def fit_station_trends(
    snapshots: DataFrame, as_of: datetime, min_days: int = 7
) -> DataFrame:
    """Fit a per-station least-squares regression of daily mean bikes on day and a weekend flag.

    ``base_level`` is the fitted weekday value on the day of ``as_of``. Weekdays and weekends share
    a slope, so centring each group on its own means reduces the fit to a simple linear regression.
    """
    day = F.col("day")
    bikes = F.col("mean_bikes")
    weekend = F.col("weekend")
    station_window = Window.partitionBy("station_code")
    day_type_window = Window.partitionBy("station_code", weekend)
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    weekday_intercept = F.avg(F.when(~weekend, bikes - slope * day))
    weekend_intercept = F.avg(F.when(weekend, bikes - slope * day))
    return (
        daily_means(snapshots)
        .withColumn(
            "day",
            interval_no("day_bucket", DAY) - interval_no(timestamp_lit(as_of), DAY),
        )
        .withColumn("weekend", is_weekend("day_bucket"))
        .repartition("station_code")
        .withColumn("x", day - F.avg(day).over(day_type_window))
        .withColumn("y", bikes - F.avg(bikes).over(day_type_window))
        .withColumn(
            "slope",
            F.try_divide(
                F.sum(x * y).over(station_window), F.sum(x * x).over(station_window)
            ),
        )
        .groupBy("station_code")
        .agg(
            F.count("*").cast("int").alias("days_used"),
            weekday_intercept.alias("base_level"),
            F.max(slope).alias("trend_per_day"),
            (weekend_intercept - weekday_intercept).alias("weekend_effect"),
            root_mean_square(y - slope * x).alias("rmse"),
        )
        .filter((F.col("days_used") >= min_days) & F.col("weekend_effect").isNotNull())
    )
