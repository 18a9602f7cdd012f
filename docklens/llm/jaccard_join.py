"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join runs in metric space using pivots, Voronoi cells and windows: see ``regions``. Unrelated
documents are all at a distance of about 1 from any pivot, so random pivots cannot provide the
initial partitioning. The initial pivots come from prefix filtering instead: two matching sets must
share one of their few rarest shingles (Chaudhuri et al., 2006). The first text with a shingle in
its prefix is that shingle's pivot, and each text is assigned to the regions of all its prefix
shingles' pivots. No match is lost, and a text that shares no prefix shingle gets no region.

Identical texts are joined once. Hashes only select candidates; distances are computed from words.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm.arrays import (
    is_first_occurrence,
    sizes_to_offsets,
    concat_ranges,
    factorize_values,
)
from docklens.llm.regions import REGION_BYTES, RegionJoin
from docklens.llm.rows import (
    ARROW_DOCUMENT_KEY_TYPE,
    DOCUMENT_KEY_TYPE,
    document_key,
    skew_aware_left_join,
    select_documents,
    stepwise,
)
from docklens.llm.shards import Shard, ShardedCorpus
from docklens.llm.shingles import ShingleSets, Similarity
from docklens.operators.components import connected_components
from docklens.session import register_module_by_value
from docklens.sources.files import OwnFolder
from docklens.sources.scratch import materialize

register_module_by_value(__name__)

# Per-text overhead in bytes when sizing a region, so many short texts cannot overload a task.
_TEXT_OVERHEAD = 1024
_DOC_FEATURES_SCHEMA = (
    f"doc {DOCUMENT_KEY_TYPE}, n_shingles long, node long, digest binary, "
    "text string, load long, rarest array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Group documents into connected components of the similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in its component) and ``component_size``.

    The similarity threshold is inclusive. A text that is null or has no words has no shingles and
    matches nothing; long texts are compared in full. Duplicate rows match like any identical texts.
    IDs may be null or non-unique, and a component's ID is null only if all its IDs are. Empty input
    gives an empty result, and extra columns are ignored.
    """
    features, groups = _cluster_documents(
        docs, RegionJoin(similarity, False, region_bytes)
    )
    members = features.select("doc", "n_shingles", "node", "digest")
    return skew_aware_left_join(
        members, groups, ["digest"], weight="copies", spread="node"
    ).select(
        "doc.doc_id",
        "n_shingles",
        F.coalesce("leader", "doc")["doc_id"].alias("component_id"),
        F.coalesce("documents", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Keep the row with the smallest ID in each ``find_near_duplicates`` group, unchanged."""
    features, groups = _cluster_documents(
        docs, RegionJoin(similarity, False, region_bytes)
    )
    singletons = features.filter(F.col("digest").isNull()).select("doc")
    representatives = groups.filter(F.col("first") == F.col("leader")).select("leader")
    return select_documents(
        docs, singletons.union(representatives), document_key("text")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return every matching pair as ``(doc_id, other_id, is_copy)``, with the smaller ID first.

    Documents with identical words are represented by the first one, and each of the others is
    listed once as its copy. Unlike ``find_near_duplicates``, the output can be quadratic in group
    size. Edge cases are handled as in that function.
    """
    with stepwise(docs.sparkSession, "jaccard") as scratch_dir:
        features, texts, edges = _build_similarity_graph(
            docs, RegionJoin(similarity, True, region_bytes), scratch_dir
        )
        representatives = texts.select("node", "first")
        pairs = (
            edges.distinct()
            .join(representatives.toDF("a", "one"), "a")
            .join(representatives.toDF("b", "other"), "b")
            .select(
                F.least("one", "other").alias("first"),
                F.greatest("one", "other").alias("doc"),
            )
        )
        members = features.select("doc", "digest", F.col("node").alias("own"))
        copies = skew_aware_left_join(
            members, texts, ["digest"], "copies", "own"
        ).filter("own != node")
        id_columns = ["first.doc_id", F.col("doc.doc_id").alias("other_id")]
        return materialize(
            pairs.select(*id_columns, F.lit(False).alias("is_copy")).union(
                copies.select(*id_columns, F.lit(True))
            )
        )


def _build_similarity_graph(
    docs: DataFrame, region_join: RegionJoin, scratch_dir: OwnFolder
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document features, the distinct candidate texts, and the edges between their nodes."""
    shards = ShardedCorpus(docs)
    frequencies = shards.frequencies(partial(_shingle_hashes, region_join.similarity))
    features = materialize(
        shards.visit(
            frequencies,
            partial(_extract_doc_features, region_join.similarity),
            _DOC_FEATURES_SCHEMA,
        )
    )
    texts = materialize(
        features.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc").alias("first"),
            F.count("*").alias("copies"),
        ),
        scratch_dir,
    )
    representatives = features.filter(F.col("load").isNotNull())
    prefix_shingles = representatives.join(texts.select("node"), "node").select(
        "node", "load", F.explode("rarest").alias("shingle")
    )
    pivots = prefix_shingles.groupBy("shingle").agg(
        F.min("node").alias("region"), F.count("*").alias("holders")
    )
    members = materialize(
        skew_aware_left_join(
            prefix_shingles,
            pivots.filter(F.col("holders") > 1),
            ["shingle"],
            "holders",
            "node",
        )
        .select("region", "node", "load")
        .dropna()
        .distinct(),
        scratch_dir,
    )
    return (
        features,
        texts,
        region_join.links(members, representatives.select("node", "text"), scratch_dir),
    )


def _cluster_documents(
    docs: DataFrame, region_join: RegionJoin
) -> tuple[DataFrame, DataFrame]:
    """Return document features, and each ``digest`` with its component's ``leader`` and size."""
    with stepwise(docs.sparkSession, "jaccard") as scratch_dir:
        features, texts, edges = _build_similarity_graph(docs, region_join, scratch_dir)
        labels = connected_components(edges.withColumn("graph", F.lit(0).cast("long")))
        labeled_texts = materialize(
            texts.join(labels, "node", "left").withColumn(
                "component", F.coalesce("component", "node")
            ),
            scratch_dir,
        )
        components = labeled_texts.groupBy("component").agg(
            F.min("first").alias("leader"),
            F.sum("copies").alias("documents"),
            F.count("*").alias("texts"),
        )
        groups = skew_aware_left_join(
            labeled_texts, components, ["component"], weight="texts", spread="node"
        )
        return features, materialize(
            groups.select("digest", "copies", "first", "leader", "documents")
        )


def _shingle_hashes(
    similarity: Similarity, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    hashes = ShingleSets(docs["text"], similarity).hashes()
    return hashes, np.ones(len(hashes), bool)


def _extract_doc_features(similarity: Similarity, shard: Shard) -> pa.Table:
    """Return one feature row per document. Match candidates get a ``digest`` of their words.

    The shard's first document with each digest also holds the ``text``, its estimated size
    (``load``), and the prefix shingles that occur elsewhere (``rarest``).
    """
    shingle_sets = ShingleSets(shard.docs["text"], similarity)
    hashes = shingle_sets.hashes()
    num_docs = len(shingle_sets.sizes)
    frequencies = shard.grades(hashes)
    # Prefix filter: a match lacks fewer than this many of a text's shingles, so it has a prefix one.
    prefix_sizes = shingle_sets.sizes * (100 - similarity.percent) // 100 + (
        shingle_sets.sizes > 0
    )
    prefix_sizes -= np.bincount(
        shingle_sets.owner[frequencies == 0], minlength=num_docs
    )
    candidates = np.flatnonzero(prefix_sizes > 0)

    words = pa.ListArray.from_arrays(
        shingle_sets.words.bounds.astype(np.int32), shingle_sets.words.strings()
    )
    texts = pc.binary_join(words.take(candidates), b" ")
    digests = pa.array(
        [hashlib.sha256(text).digest() for text in texts.to_pylist()], pa.binary()
    )
    is_first = is_first_occurrence(factorize_values(texts))
    representatives, texts = candidates[is_first], texts.filter(is_first)

    shared = np.flatnonzero(
        (frequencies > 0) & np.isin(shingle_sets.owner, representatives)
    )
    shared = shared[
        np.lexsort((hashes[shared], frequencies[shared], shingle_sets.owner[shared]))
    ]
    prefix_indices = shared[
        concat_ranges(
            np.searchsorted(shingle_sets.owner[shared], representatives),
            prefix_sizes[representatives],
        )
    ]
    offsets = sizes_to_offsets(prefix_sizes[representatives]).astype(np.int32)
    prefixes = pa.ListArray.from_arrays(offsets, hashes[prefix_indices].view(np.int64))

    def scatter_to_rows(rows: np.ndarray, values: pa.Array) -> pa.Array:
        indices = np.full(num_docs, -1)
        indices[rows] = np.arange(len(rows))
        return values.take(pa.array(indices, mask=indices < 0))

    estimated_bytes = pc.add(pc.binary_length(texts).cast(pa.int64()), _TEXT_OVERHEAD)
    return pa.table(
        {
            "doc": shard.docs["doc"].cast(ARROW_DOCUMENT_KEY_TYPE),
            "n_shingles": shingle_sets.sizes,
            "node": (shard.number << 32) + np.arange(num_docs),
            "digest": scatter_to_rows(candidates, digests),
            "text": scatter_to_rows(representatives, texts.view(pa.string())),
            "load": scatter_to_rows(representatives, estimated_bytes),
            "rarest": scatter_to_rows(representatives, prefixes),
        }
    )
