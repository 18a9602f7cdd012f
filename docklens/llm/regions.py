"""Recursive metric-space similarity join that finds all similar text pairs within each region.

Jaccard distance obeys the triangle inequality. Pivots partition a region into Voronoi cells. A text
is also replicated to an earlier pivot's cell if that pivot is at most twice the similarity radius
farther away than its nearest one, so every similar pair shares a cell. Each cell becomes a new
region. Spark splits regions that are too large for one task, and each task keeps splitting locally.

A region that pivots cannot split, such as a dense cluster of near duplicates, is treated as a ball
around them. Texts similar to those pivots form its core. They are already connected, so they need
no pairwise comparison. Only non-core texts are compared, tile by tile, and only those inside the
core's distance window are compared with the core.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docklens.llm.arrays import sizes_to_offsets, run_bounds
from docklens.llm.rows import skew_aware_left_join, get_shuffle_partitions
from docklens.llm.shingles import ShingleSets, Similarity
from docklens.operators.components import label_connected_components
from docklens.session import register_module_by_value
from docklens.sources.files import OwnFolder
from docklens.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

REGION_BYTES = 4 << 20
NUM_PIVOTS = 16

# Split a region only if its cells retain at most this fraction of its candidate pairs.
_SPLIT_RATIO_THRESHOLD = 0.75
_TEXTS_PER_TILE = 512
_MAX_BUFFERED_EDGES = 1 << 20
_PLACEMENT_SCHEMA = "region long, node long, load long, cells array<int>, centre long, in_window boolean"


@dataclass(frozen=True)
class Placement:
    """Assignment of texts to ``cells`` (one column per site) and to the core around ``centre``.

    Core texts are connected to the centre. A text outside the window cannot match any core text.
    """

    cells: np.ndarray
    centre: int
    in_core: np.ndarray
    in_window: np.ndarray


def place(
    shingle_sets: ShingleSets, members: np.ndarray, pivots: np.ndarray
) -> Placement:
    """Assign texts to Voronoi cells and flag those in the core and in its window.

    The sites and centre depend only on the pivots, so all partitions of a region agree on them.
    """
    margin = 2 * shingle_sets.similarity.radius
    pivot_distances, pivot_matches = shingle_sets.compare(pivots, pivots)
    sites = []
    for pivot in range(len(pivots)):
        if (pivot_distances[pivot, sites] > margin).all():
            sites.append(pivot)
    roots = label_connected_components(len(pivots), *np.nonzero(pivot_matches))
    centre = np.bincount(roots).argmax()

    distances, matches = shingle_sets.compare(members, pivots)
    site_distances = distances[:, sites]
    is_close = site_distances <= site_distances.min(axis=1, keepdims=True) + margin
    is_nearest_or_earlier = np.arange(len(sites)) <= site_distances.argmin(
        axis=1, keepdims=True
    )
    return Placement(
        cells=is_close & is_nearest_or_earlier,
        centre=pivots[centre],
        in_core=matches[:, roots == centre].any(axis=1),
        in_window=distances[:, roots == centre].min(axis=1) <= margin,
    )


@dataclass(frozen=True)
class RegionJoin:
    """Finds all similar pairs if ``every_link`` is set, else enough to preserve connectivity."""

    similarity: Similarity
    every_link: bool = False
    region_bytes: int = REGION_BYTES

    def links(
        self, members: DataFrame, texts: DataFrame, scratch_dir: OwnFolder
    ) -> DataFrame:
        """Return edges ``(a, b)`` for ``members`` (region, node, load) and ``texts`` (node, text)."""
        leaves, edges = [], []
        is_large = F.col("total") > self.region_bytes
        while True:
            region_sizes = members.groupBy("region").agg(
                F.count("*").alias("size"), F.sum("load").alias("total")
            )
            with_sizes, metrics = materialize_with_metrics(
                skew_aware_left_join(
                    members, region_sizes, ["region"], "size", "node"
                ).filter(F.col("size") > 1),
                scratch_dir,
                large=F.count_if(is_large),
            )
            leaves.append(with_sizes.filter(~is_large).select("region", "node", "load"))
            if not metrics["large"]:
                break
            placements = materialize(
                self._placed(with_sizes.filter(is_large), texts), scratch_dir
            )
            split_decisions, metrics = materialize_with_metrics(
                self._judged(placements), scratch_dir, divided=F.count_if("divides")
            )
            unsplittable = split_decisions.filter(~F.col("divides"))
            leaves.append(self._tiles(unsplittable))
            edges.append(unsplittable.select("centre", "node").dropna().toDF("a", "b"))
            if not metrics["divided"]:
                break
            members = (
                split_decisions.filter("divides")
                .withColumn("cell", F.explode("cells"))
                .select(F.xxhash64("region", "cell").alias("region"), "node", "load")
            )
        leaf_edges = self._within_tasks(reduce(DataFrame.union, leaves), texts)
        return reduce(DataFrame.union, edges, leaf_edges)

    def _parts(self, load: Column) -> Column:
        return F.ceil(load / self.region_bytes)

    def _placed(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute placements for large regions, replicating a region's pivots to its partitions."""
        node_hash = F.xxhash64("node", "region")
        num_partitions = self._parts(F.col("total"))
        row_number = F.row_number().over(
            Window.partitionBy("region").orderBy(node_hash)
        )
        pivots = (
            members.withColumn("turn", row_number)
            .filter(F.col("turn") <= NUM_PIVOTS)
            .select(
                "region",
                "node",
                "load",
                F.sequence(F.lit(0), num_partitions - 1).alias("parts"),
            )
        )
        partitioned_members = members.select(
            "region", "node", "load", F.array(F.pmod(node_hash, num_partitions))
        )
        return (
            pivots.withColumn("is_member", F.lit(False))
            .union(partitioned_members.withColumn("is_member", F.lit(True)))
            .join(texts, "node")
            .withColumn("part", F.explode("parts"))
            .drop("parts")
            .groupBy("region", "part")
            .applyInArrow(
                lambda partition: self._place_part(partition), _PLACEMENT_SCHEMA
            )
        )

    def _place_part(self, partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("node")
        is_member = partition["is_member"].to_numpy()
        shingle_sets = ShingleSets(partition["text"], self.similarity)
        placement = place(
            shingle_sets, np.flatnonzero(is_member), np.flatnonzero(~is_member)
        )
        cells = placement.cells.nonzero()[1].astype(np.int32)
        offsets = sizes_to_offsets(placement.cells.sum(axis=1)).astype(np.int32)
        centre = np.full(
            len(placement.cells), partition["node"][placement.centre].as_py()
        )
        members = partition.select(["region", "node", "load"]).filter(is_member)
        return pa.table(
            {
                **dict(zip(members.column_names, members.columns)),
                "cells": pa.ListArray.from_arrays(offsets, cells),
                "centre": pa.array(centre, mask=~placement.in_core | self.every_link),
                "in_window": placement.in_window,
            }
        )

    def _judged(self, placements: DataFrame) -> DataFrame:
        """Add each region's split decision, ``divides``, and its non-core and core block counts."""
        load = F.col("load")
        is_non_core = F.col("centre").isNull()
        is_first_copy = F.col("copy") == 0
        cell_stats = (
            placements.select("*", F.posexplode("cells").alias("copy", "cell"))
            .groupBy("region", "cell")
            .agg(
                F.pow(F.count("*"), 2).alias("pairs"),
                F.count_if(is_first_copy).alias("size"),
                F.sum(F.when(is_first_copy & is_non_core, load).otherwise(0)).alias(
                    "rest"
                ),
                F.sum(F.when(is_first_copy & ~is_non_core, load).otherwise(0)).alias(
                    "core"
                ),
            )
        )
        region_stats = cell_stats.groupBy("region").agg(
            F.sum("size").alias("size"),
            (F.sum("pairs") <= _SPLIT_RATIO_THRESHOLD * F.pow(F.sum("size"), 2)).alias(
                "divides"
            ),
            self._parts(F.sum("rest")).alias("rest_blocks"),
            self._parts(F.sum("core")).alias("core_blocks"),
        )
        return skew_aware_left_join(
            placements, region_stats, ["region"], "size", "node"
        )

    def _tiles(self, unsplittable: DataFrame) -> DataFrame:
        """Create one region per pair of blocks to compare. Non-core blocks are numbered first."""
        non_core_blocks = F.col("rest_blocks")
        core_blocks = F.col("core_blocks")
        in_core = F.col("centre").isNotNull()
        node_hash = F.xxhash64("node")
        block = F.when(
            in_core, non_core_blocks + F.pmod(node_hash, core_blocks)
        ).otherwise(F.pmod(node_hash, non_core_blocks))
        num_paired_blocks = F.when(
            ~in_core & F.col("in_window"), non_core_blocks + core_blocks
        ).otherwise(non_core_blocks)
        tile_id = F.xxhash64(
            "region", F.least("block", "other"), F.greatest("block", "other")
        )
        return (
            unsplittable.filter(non_core_blocks > 0)
            .withColumns(
                {
                    "block": block,
                    "other": F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)),
                }
            )
            .select(tile_id.alias("region"), "node", "load")
        )

    def _within_tasks(self, leaves: DataFrame, texts: DataFrame) -> DataFrame:
        (total_load,) = leaves.agg(F.sum("load")).first()
        min_bundles = math.ceil(2 * (total_load or 0) / self.region_bytes)
        num_bundles = max(min_bundles, get_shuffle_partitions(leaves.sparkSession))
        return (
            leaves.join(texts, "node")
            .withColumn("bundle", F.pmod(F.xxhash64("region"), F.lit(num_bundles)))
            .groupBy("bundle")
            .applyInArrow(lambda bundle: self._join_bundle(bundle), "a long, b long")
        )

    def _join_bundle(self, bundle: pa.Table) -> pa.Table:
        """Self-join each small region in a bundle, shingling texts they share only once."""
        bundle = bundle.sort_by([("region", "ascending"), ("node", "ascending")])
        nodes, first_indices, text_indices = np.unique(
            bundle["node"], return_index=True, return_inverse=True
        )
        shingle_sets = ShingleSets(bundle["text"].take(first_indices), self.similarity)
        regions = np.split(text_indices, run_bounds(bundle["region"].to_numpy())[1:-1])
        compact_edges = (
            partial(np.unique, axis=1)
            if self.every_link
            else partial(_spanning_forest, len(nodes))
        )
        edge_buffer = [np.empty((2, 0), np.int64)]
        num_new_edges = 0
        for region in regions:
            for pairs in self._descend(shingle_sets, region):
                edge_buffer.append(pairs)
                num_new_edges += pairs.shape[1]
                if num_new_edges > _MAX_BUFFERED_EDGES:
                    edge_buffer = [compact_edges(np.hstack(edge_buffer))]
                    num_new_edges = 0
        a, b = compact_edges(np.hstack(edge_buffer))
        return pa.table({"a": nodes[a], "b": nodes[b]})

    def _descend(self, shingle_sets: ShingleSets, members: np.ndarray):
        if len(members) <= NUM_PIVOTS:
            yield from _iter_similar_pairs(shingle_sets, members, members)
            return
        placement = place(
            shingle_sets,
            members,
            members[np.arange(NUM_PIVOTS) * len(members) // NUM_PIVOTS],
        )
        if (placement.cells.sum(axis=0) ** 2).sum() <= _SPLIT_RATIO_THRESHOLD * len(
            members
        ) ** 2:
            for cell in placement.cells.T:
                yield from self._descend(shingle_sets, members[cell])
            return
        in_core = placement.in_core & (not self.every_link)
        core = members[in_core]
        non_core = members[~in_core]
        yield np.stack([np.full(len(core), placement.centre), core])
        yield from _iter_similar_pairs(shingle_sets, non_core, non_core)
        yield from _iter_similar_pairs(
            shingle_sets, members[placement.in_window & ~in_core], core
        )


def _iter_similar_pairs(shingle_sets: ShingleSets, left: np.ndarray, right: np.ndarray):
    """Yield similar pairs between two arrays of text indices, tile by tile, lower index first."""
    for i, j in product(
        range(0, len(left), _TEXTS_PER_TILE), range(0, len(right), _TEXTS_PER_TILE)
    ):
        if left is not right or i <= j:
            _, matches = shingle_sets.compare(
                left[i : i + _TEXTS_PER_TILE], right[j : j + _TEXTS_PER_TILE]
            )
            rows, columns = np.nonzero(matches)
            pairs = np.sort([left[i + rows], right[j + columns]], axis=0)
            yield pairs[:, pairs[0] < pairs[1]]


def _spanning_forest(size: int, pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to one edge per non-root node, linking it to its component's root."""
    roots = label_connected_components(size, *pairs)
    non_roots = np.flatnonzero(roots != np.arange(size))
    return np.stack([roots[non_roots], non_roots])
