"""Nearest-neighbour availability search and clustering of empty stations into shortage zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.functions.clock import HOUR, interval_no, interval_start_from_index
from docklens.functions.geo import map_index
from docklens.operators.components import connected_components
from docklens.operators.proximity import pairs_within
from docklens.sources.scratch import materialize
from docklens.spatial.places import DETOUR_M, WALKING_M, nearby_sites, placed_stations


def find_nearest_available(
    snapshots: DataFrame, top_k: int = 3, radius_m: float = DETOUR_M
) -> DataFrame:
    """For each station without a bike or a free dock, find the nearest stations that have one.

    If there is no alternative within the radius, a single row with ``choice_no`` 0 is returned
    for that station and ``need``.
    """

    def build_availability(need: str, count_col: str, flag_col: str) -> Column:
        return F.struct(
            F.lit(need).alias("need"),
            F.col(count_col).alias("available"),
            (F.col("is_installed") & F.col(flag_col)).alias("is_open"),
        )

    fields = [
        "bikes_available",
        "docks_available",
        "is_installed",
        "is_renting",
        "is_returning",
    ]
    resources = F.array(
        build_availability("bike", "bikes_available", "is_renting"),
        build_availability("dock", "docks_available", "is_returning"),
    )
    inventory = placed_stations(snapshots, fields).select(
        "station_code", "site", F.inline(resources)
    )
    shortages = inventory.filter(F.col("available") == 0).select(
        "station_code", "need", "site"
    )

    # Stations at the same site always tie on distance, so only the first top_k per site can rank.
    site_window = Window.partitionBy("need", "site").orderBy("station_code")
    candidates = (
        inventory.filter(F.col("is_open") & (F.col("available") > 0))
        .withColumn("place", F.row_number().over(site_window))
        .filter(F.col("place") <= top_k)
        .select(
            "need",
            "available",
            F.col("station_code").alias("alternative_code"),
            F.col("site").alias("other"),
        )
    )
    distance_window = Window.partitionBy("station_code", "need").orderBy(
        "distance_m", "alternative_code"
    )
    nearest = (
        pairs_within(shortages, candidates, ("site", "other"), radius_m, on=["need"])
        .withColumn("choice_no", F.row_number().over(distance_window))
        .filter(F.col("choice_no") <= top_k)
    )
    return shortages.join(nearest, ["station_code", "need"], "left").select(
        "station_code",
        "need",
        F.coalesce("choice_no", F.lit(0)).alias("choice_no"),
        "alternative_code",
        "distance_m",
        "available",
    )


def shortage_zones(snapshots: DataFrame, radius_m: float = WALKING_M) -> DataFrame:
    """Group the stations that ran empty in each hour into connected components by proximity.

    Each zone is identified by its lowest station code.
    """
    stations = placed_stations(snapshots)
    empty_stations = materialize(
        snapshots.filter(F.col("is_installed") & station.is_empty())
        .select("station_code", interval_no("collected_at", HOUR).alias("graph"))
        .distinct()
        .join(
            stations.select("station_code", map_index("site").alias("node")),
            "station_code",
        )
    )
    site_pairs = (
        nearby_sites(stations.select("site").distinct(), radius_m)
        .select(map_index("site").alias("a"), map_index("other").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )
    nodes = empty_stations.select("graph", "node").distinct()
    edges = site_pairs.join(nodes.toDF("graph", "a"), "a").join(
        nodes.toDF("graph", "b"), ["graph", "b"]
    )

    members = empty_stations.join(
        connected_components(edges), ["graph", "node"], "left"
    ).select("graph", "station_code", F.coalesce("component", "node").alias("zone"))
    zones = members.groupBy("graph", "zone").agg(
        F.min("station_code").alias("zone_code"), F.count("*").alias("zone_size")
    )
    return members.join(zones, ["graph", "zone"]).select(
        interval_start_from_index("graph", HOUR).alias("hour_bucket"),
        "station_code",
        "zone_code",
        "zone_size",
    )
