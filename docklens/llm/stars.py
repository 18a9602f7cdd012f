"""Join-based connected components using alternating large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm.rows import skew_aware_left_join, stepwise
from docklens.sources.scratch import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``.

    Edges are ``(a, b)`` pairs of any orderable type. Self-loops and edges with a null endpoint are
    ignored. The edge count never grows, the number of iterations is logarithmic in path length,
    and the neighbours of a high-degree node are aggregated without being collected.
    """
    high, low = F.col("high"), F.col("low")
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with stepwise(edges.sparkSession, "stars") as scratch_dir:
        while True:
            edges = materialize(edges.filter(high > low).distinct(), scratch_dir)
            endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), "low")
            nodes, metrics = materialize_with_metrics(
                _min_neighbours(endpoints, "node"),
                scratch_dir,
                unsettled=F.count_if(
                    (F.col("least") < F.col("node")) & (F.col("degree") > 1)
                ),
            )
            if not metrics["unsettled"]:
                return materialize(
                    nodes.select("node", F.col("least").alias("component"))
                )

            # Large-star: connect each node's larger neighbours to its neighbourhood's minimum.
            min_neighbours = nodes.withColumnRenamed("node", "low")
            joined = skew_aware_left_join(
                edges, min_neighbours, ["low"], "degree", "high"
            )
            edges = materialize(
                joined.select("high", F.col("least").alias("low")), scratch_dir
            )
            # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
            min_neighbours = _min_neighbours(edges, "high")
            joined = skew_aware_left_join(
                edges, min_neighbours, ["high"], "degree", "low"
            ).select("low", "least")
            edges = joined.union(min_neighbours.select("high", "least")).toDF(
                "high", "low"
            )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(node_col).agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
