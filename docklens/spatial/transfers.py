"""Greedy matching of nearly full stations to nearly empty ones, closest pairs first."""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.functions.rounding import integer_divide
from docklens.operators.components import connected_components
from docklens.operators.frames import explode_range, union_by_name
from docklens.operators.proximity import pairs_within
from docklens.operators.scans import (
    SLICE_ROWS,
    sampled_text_slice,
    with_preceding_aggregates,
)
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize, materialize_with_metrics
from docklens.spatial.places import DETOUR_M, placed_stations

register_module_by_value(__name__)

ROLES = ["donor", "receiver"]

# Maximum component size (routes plus stations) that is matched in a single task.
MAX_LOCAL_MATCH_ROWS = 500_000

_MATCH_COLUMNS = [
    "distance_m",
    "donor_queue",
    "receiver_queue",
    "donor_place",
    "receiver_place",
    "pairs",
]


def match_rebalancing_pairs(
    snapshots: DataFrame,
    radius_m: float = DETOUR_M,
    full_pct: int = 80,
    empty_pct: int = 20,
    sweep_rows: int = MAX_LOCAL_MATCH_ROWS,
) -> DataFrame:
    """Greedily match donors to receivers and compute the number of bikes to move.

    Pairs are ranked by distance in whole metres, then donor code, then receiver code. A transfer
    never takes either station past half its capacity. Stations are grouped into one queue per
    site and role, ordered by code, and matching runs on those queues.
    """
    candidates = _build_queues(
        snapshots, full_pct, empty_pct, min(sweep_rows, SLICE_ROWS)
    )
    queue_ids = materialize(
        candidates.filter(F.col("place") == 0)
        .orderBy("line.site")
        .select("line", F.monotonically_increasing_id().alias("queue"))
    )
    queued = materialize(
        candidates.join(queue_ids, "line").select(
            "queue", "place", "station_code", "bikes"
        )
    )

    def select_sites(role: str) -> DataFrame:
        queues = queue_ids.filter(F.col("line.role") == role)
        return queues.select(
            F.col("queue").alias(f"{role}_queue"), F.col("line.site").alias(role)
        )

    routes = pairs_within(
        *map(select_sites, ROLES), ("donor", "receiver"), radius_m
    ).select(
        "donor_queue",
        "receiver_queue",
        F.round("distance_m").cast("long").alias("distance_m"),
    )
    matches = union_by_name(
        *_match_queues(queued.drop("bikes"), materialize(routes), sweep_rows)
    )

    pairs = explode_range(matches, "step", F.lit(0), F.col("pairs") - 1)
    for role in ROLES:
        join_keys = [f"{role}_queue", f"{role}_place"]
        pairs = pairs.withColumn(
            join_keys[1], F.col(join_keys[1]) + F.col("step")
        ).join(queued.toDF(*join_keys, f"{role}_code", f"{role}_bikes"), join_keys)
    return pairs.select(
        "donor_code",
        "receiver_code",
        F.col("distance_m").cast("int"),
        F.least("donor_bikes", "receiver_bikes").cast("int").alias("bikes_to_move"),
    )


def _build_queues(
    snapshots: DataFrame, full_pct: int, empty_pct: int, slice_rows: int
) -> DataFrame:
    """Assign each donor and receiver a queue key (``line``) and zero-based position (``place``).

    ``bikes`` is the station's surplus or deficit relative to half its capacity.
    """
    bikes = F.col("bikes_available")
    capacity = F.col("capacity")
    code = F.col("station_code")
    role = F.when(bikes * 100 >= capacity * full_pct, "donor").when(
        bikes * 100 <= capacity * empty_pct, "receiver"
    )
    candidates = (
        placed_stations(snapshots, ["bikes_available", "capacity", "is_installed"])
        .filter(F.col("is_installed") & (capacity > 0) & role.isNotNull())
        .select(
            "station_code",
            F.struct(role.alias("role"), "site").alias("line"),
            F.abs(bikes - integer_divide(capacity, F.lit(2))).alias("bikes"),
        )
    )
    slice_no = sampled_text_slice(
        "station_code", candidates, candidates.count(), slice_rows
    )
    numbered = with_preceding_aggregates(
        candidates, ["line"], code, slice_no, place=(F.sum, F.lit(1))
    )
    return numbered.fillna(0, "place")


def _match_queues(
    unmatched: DataFrame, routes: DataFrame, sweep_rows: int
) -> Iterator[DataFrame]:
    """Yield the greedily matched routes, with starting queue positions and number of ``pairs``.

    Connected components of the remaining routes are independent, so each one that fits in a task
    is matched there in a single pass. In larger components, a route that ranks first for both of
    its queues is always part of the matching. Each iteration takes all such routes, which splits
    the component.
    """
    while True:
        endpoints = [
            F.col("donor_queue").alias("a"),
            F.col("receiver_queue").alias("b"),
        ]
        labels = connected_components(
            routes.select(F.lit(0).cast("long").alias("graph"), *endpoints)
        )
        graph_df = union_by_name(
            routes.withColumn("queue", F.col("donor_queue")), unmatched
        ).join(labels.select(F.col("node").alias("queue"), "component"), "queue")
        sizes = graph_df.groupBy("component").agg(
            (F.count("*") <= sweep_rows).alias("fits")
        )
        graph_df, metrics = materialize_with_metrics(
            graph_df.join(sizes, "component"), left=F.count_if(~F.col("fits"))
        )
        schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        yield graph_df.filter("fits").groupBy("component").applyInArrow(
            _greedy_match_component, schema
        )
        if not metrics["left"]:
            return

        oversized = graph_df.filter(~F.col("fits"))
        unmatched, routes = (
            oversized.select(df.columns).dropna() for df in (unmatched, routes)
        )
        matches = materialize(_mutual_best(unmatched, routes))
        yield matches
        positions = F.create_map(
            "donor_queue", "donor_place", "receiver_queue", "receiver_place"
        )
        offsets = matches.select(
            F.explode(positions).alias("queue", "first"), "pairs"
        ).select("queue", (F.col("first") + F.col("pairs")).alias("served"))
        is_unmatched = F.col("place") >= F.coalesce("served", F.lit(0))
        unmatched = materialize(
            unmatched.join(offsets, "queue", "left").filter(is_unmatched).drop("served")
        )
        for queue_col in ["donor_queue", "receiver_queue"]:
            routes = routes.join(
                unmatched.select(F.col("queue").alias(queue_col)),
                queue_col,
                "left_semi",
            )
        routes = materialize(routes)


def _greedy_match_component(component: pa.Table) -> pa.Table:
    """Greedily match one connected component.

    A route's priority can only get worse, so stale heap entries are updated lazily.
    """
    stations = component.select(["queue", "station_code", "place"]).drop_null()
    queues = defaultdict(list)
    for queue, *station in zip(
        *stations.sort_by([("place", "descending")]).to_pydict().values()
    ):
        queues[queue].append(station)
    routes = component.select(_MATCH_COLUMNS[:3]).drop_null().to_pydict().values()
    heap = sorted(
        (distance, (), donors, receivers)
        for distance, donors, receivers in zip(*routes)
    )
    matches = []
    while heap:
        distance, cached_codes, *endpoints = heapq.heappop(heap)
        if all(queues[endpoint] for endpoint in endpoints):
            head_codes = tuple(queues[endpoint][-1][0] for endpoint in endpoints)
            if head_codes == cached_codes:
                positions = [queues[endpoint].pop()[1] for endpoint in endpoints]
                matches.append(
                    dict(zip(_MATCH_COLUMNS, [distance, *endpoints, *positions, 1]))
                )
            heapq.heappush(heap, (distance, head_codes, *endpoints))
    return pa.Table.from_pylist(
        matches, pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64()))
    )


def _mutual_best(unmatched: DataFrame, routes: DataFrame) -> DataFrame:
    heads = unmatched.groupBy("queue").agg(
        F.min("station_code"), F.min("place"), F.count("*")
    )
    for role in ROLES:
        columns = [f"{role}_{name}" for name in ["queue", "code", "place", "waiting"]]
        routes = routes.join(heads.toDF(*columns), f"{role}_queue")

    queue_cols = ["donor_queue", "receiver_queue"]
    code_cols = ["donor_code", "receiver_code"]
    route_cols = [*queue_cols, "donor_place", "receiver_place"]
    max_pairs = F.least("donor_waiting", "receiver_waiting").alias("both_wait")
    best_route = F.min(F.struct("distance_m", *code_cols, *route_cols, max_pairs))
    last_tied_route = F.max(F.struct(-F.col("distance_m"), *code_cols))
    has_tie = (best_route[code_cols[0]] != last_tied_route[code_cols[0]]) | (
        best_route[code_cols[1]] != last_tied_route[code_cols[1]]
    )
    # With no tie on distance, a route remains the best until one of its queues is empty.
    pair_count = F.when(F.col("has_rival"), 1).otherwise(F.col("route.both_wait"))
    return (
        routes.withColumn("queue", F.explode(F.array(*queue_cols)))
        .groupBy("queue")
        .agg(best_route.alias("route"), has_tie.alias("has_rival"))
        .groupBy("route")
        .agg(F.count("*").alias("votes"), F.bool_or("has_rival").alias("has_rival"))
        .filter(F.col("votes") == 2)
        .select(
            *[f"route.{name}" for name in ["distance_m", *route_cols]],
            pair_count.alias("pairs"),
        )
    )
