"""Overflow pressure from bike returns diverted from saturated stations to their neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions import station
from docklens.operators.frames import union_by_name
from docklens.sources.scratch import materialize, materialize_with_metrics
from docklens.spatial.places import WALKING_M, nearby_sites, placed_stations


def compute_overflow_pressure(
    snapshots: DataFrame,
    radius_m: float = WALKING_M,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute a PageRank-style pressure per station: 1 plus the inflow from its neighbours.

    A station propagates its pressure, scaled by ``damping`` and the fraction of time it is
    saturated, evenly to its neighbours. The result's relative error is at most ``tolerance``.

    Flow between stations at the same site has a closed form, so only flow between sites is
    iterated. If ``level`` is 1 plus everything propagated within the radius of a site, a station
    there that sends ``rate`` of its pressure to each neighbour has pressure ``level / (1 + rate)``.
    """
    saturated_share = F.avg(station.is_saturated().cast("int"))
    stations = placed_stations(snapshots, saturated_share=saturated_share)
    sites = stations.groupBy("site").agg(F.count("*").alias("size"))
    edges = materialize(nearby_sites(sites, radius_m).select("site", "other", "size"))
    degrees = edges.groupBy(F.col("other").alias("site")).agg(
        (F.sum("size") - 1).alias("neighbours")
    )

    rate = F.coalesce(
        F.try_divide(damping * F.col("saturated_share"), "neighbours"), F.lit(0.0)
    )
    station_rates = stations.join(degrees, "site").withColumn("rate", rate)
    # The fraction of a site's level contributed by its own stations.
    local_share = F.col("own_part")
    site_shares = materialize(
        station_rates.groupBy("site").agg(F.sum(rate / (1 + rate)).alias("own_part"))
    )
    flows = (
        edges.filter(F.col("site") != F.col("other"))
        .join(site_shares.filter(local_share > 0), "site")
        .select("site", "other", (local_share / (1 - local_share)).alias("weight"))
    )
    inflow = F.coalesce("inflow", F.lit(0.0))
    return (
        station_rates.join(site_shares, "site")
        .join(compute_total_inflow(materialize(flows), tolerance), "site", "left")
        .select(
            "station_code",
            "neighbours",
            "saturated_share",
            F.greatest((1 + inflow) / (1 - local_share) / (1 + rate), F.lit(1.0)).alias(
                "pressure"
            ),
        )
    )


def compute_total_inflow(flows: DataFrame, tolerance: float) -> DataFrame:
    """Compute total inflow per site by propagating 1 from every site until convergence.

    ``flows`` holds the ``weight`` of each edge from ``site`` to ``other``. If no site's residual
    exceeds ``tolerance``, neither does the relative error of any total. Half of this error budget
    covers the final iteration; the other half allows small values to be pruned early, so later
    iterations process only the few clusters that converge slowly.
    """
    contributions = flows.select("other", F.col("weight").alias("inflow"))
    deltas = []
    while True:
        delta, metrics = materialize_with_metrics(
            contributions.groupBy(F.col("other").alias("site")).agg(
                F.sum("inflow").alias("inflow")
            ),
            largest=F.max("inflow"),
        )
        deltas.append(delta)
        if (metrics["largest"] or 0) <= tolerance / 2:
            return (
                union_by_name(*deltas)
                .groupBy("site")
                .agg(F.sum("inflow").alias("inflow"))
            )
        prune_threshold = tolerance / 2 / (len(deltas) * (len(deltas) + 1))
        contributions = flows.join(
            delta.filter(F.col("inflow") > prune_threshold), "site"
        ).select("other", (F.col("inflow") * F.col("weight")).alias("inflow"))
