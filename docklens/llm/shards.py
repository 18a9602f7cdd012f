"""Corpus-wide n-gram frequency counting without shuffling one row per n-gram.

Documents are hash-partitioned into shards of a few megabytes. Each shard sorts its documents
deterministically, so a word's offset within the shard is stable across passes and retries,
regardless of the document ids. A shard sends its distinct hashes as one packed request per hash
bucket and receives one byte per hash: five bytes per n-gram, compared with forty for a row.

Hashes are truncated before the shuffle, so collisions are possible. They can inflate a count but
never reduce it, and identical n-grams always get the same count. Callers use the counts only to
select candidates for comparison.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm.arrays import (
    to_binary_array,
    changes,
    flatten_binary_array,
    run_bounds,
)
from docklens.llm.rows import document_key, get_shuffle_partitions
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize

register_module_by_value(__name__)

SHARD_BYTES = 4 << 20

_ROW_OVERHEAD = 32
# Each hash is sent with one byte: its count in the shard, plus a flag if any occurrence is indexed.
_MAX_TRACKED_COUNT = 0x7F
_INDEXED_FLAG = 0x80
_STEPS_PER_DOUBLING = 6

# Maps a shard's documents to their hashes and a mask of the hashes to index.
Hasher = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def quantize_frequency(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one byte on a log scale. Only a count of 1 maps to 0."""
    return np.minimum(np.log2(counts) * _STEPS_PER_DOUBLING, 255).astype(np.uint8)


@dataclass(frozen=True)
class Shard:
    """A shard within a task: its sorted ``docs`` and the rows cogrouped with them (``mail``)."""

    number: int
    total: int
    docs: pa.Table
    mail: pa.Table

    def grades(self, hashes: np.ndarray) -> np.ndarray:
        """Return the quantized frequency of each hash.

        ``hashes`` must be the same hashes that ``ShardedCorpus.frequencies`` counted for this shard.
        """
        responses, _ = flatten_binary_array(self.mail.sort_by("bucket")["grades"])
        order, is_run_start, _ = _sorted_runs(_truncate_hashes(hashes, self.total))
        quantized_freqs = np.empty(len(hashes), np.uint8)
        quantized_freqs[order] = responses[np.cumsum(is_run_start) - 1]
        return quantized_freqs


class ShardedCorpus:
    """A corpus of ``(shard, doc, text)`` rows. All passes in a query reuse the same shuffle."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        texts = docs.select(document_key("text"), F.col("text").cast("string"))
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD
        key_stats = texts.groupBy("doc").agg(
            F.sum(row_bytes).alias("load"), F.count("*").alias("rows")
        )
        is_hot_key = (F.col("rows") > 1) & (F.col("load") > shard_bytes)
        total_bytes, n_hot_keys = key_stats.agg(
            F.sum("load"), F.count_if(is_hot_key)
        ).first()
        min_shards = math.ceil((total_bytes or 0) / shard_bytes)
        self.total = max(min_shards, get_shuffle_partitions(docs.sparkSession))
        partition_hash = F.xxhash64("doc")
        if n_hot_keys:
            # Duplicate rows need a surrogate key. Materialize it to keep it stable across retries.
            texts = materialize(
                texts.withColumn("copy", F.monotonically_increasing_id())
            )
            partition_hash = F.xxhash64("copy")
        shard = F.pmod(partition_hash, F.lit(self.total)).alias("shard")
        self._texts = texts.select("doc", "text", shard)

    def frequencies(self, hasher: Hasher) -> DataFrame:
        """Return the quantized corpus frequencies of each shard's hashes, or 0 if not indexed."""
        n_shards = self.total

        def build_requests(key: tuple, docs: pa.Table) -> pa.Table:
            hashes, is_indexed = hasher(docs)
            return _build_frequency_requests(
                key[0].as_py(), _truncate_hashes(hashes, n_shards), is_indexed
            )

        requests = self._texts.groupBy("shard").applyInArrow(
            build_requests, "bucket long, shard long, hashes binary, tallies binary"
        )
        return requests.groupBy("bucket").applyInArrow(
            _build_frequency_responses, "shard long, bucket long, grades binary"
        )

    def visit(
        self, messages: DataFrame, func: Callable[[Shard], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the corpus with ``messages`` by ``shard`` and apply ``func`` to each shard."""
        n_shards = self.total

        def process_shard(
            key: tuple, docs: pa.Table, shard_messages: pa.Table
        ) -> pa.Table:
            return func(
                Shard(key[0].as_py(), n_shards, docs.sort_by("doc"), shard_messages)
            )

        grouped_messages = messages.toDF(*messages.columns).groupBy("shard")
        return (
            self._texts.groupBy("shard")
            .cogroup(grouped_messages)
            .applyInArrow(process_shard, schema)
        )


def _truncate_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket id, keeping the low 32 bits."""
    bucket = ((hashes >> 32) * np.uint64(n_buckets)) >> 32
    return (bucket << 32) | (hashes & np.uint64(0xFFFFFFFF))


def _sorted_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, a mask of run starts in the sorted keys, and the distinct keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_run_start = changes(sorted_keys)
    return order, is_run_start, sorted_keys[is_run_start]


def _build_frequency_requests(
    shard_id: int, keys: np.ndarray, is_indexed: np.ndarray
) -> pa.Table:
    order, is_run_start, distinct_keys = _sorted_runs(keys)
    run_ids = np.cumsum(is_run_start) - 1
    packed_counts = np.minimum(np.bincount(run_ids), _MAX_TRACKED_COUNT).astype(
        np.uint8
    )
    packed_counts[run_ids[is_indexed[order]]] |= _INDEXED_FLAG
    buckets = (distinct_keys >> 32).astype(np.int64)
    bounds = run_bounds(buckets)
    return pa.table(
        {
            "bucket": buckets[bounds[:-1]],
            "shard": np.full(len(bounds) - 1, shard_id),
            "hashes": to_binary_array(distinct_keys.astype("<u4"), bounds),
            "tallies": to_binary_array(packed_counts, bounds),
        }
    )


def _build_frequency_responses(parcels: pa.Table) -> pa.Table:
    hashes, _ = flatten_binary_array(parcels["hashes"])
    packed_counts, bounds = flatten_binary_array(parcels["tallies"])
    order, is_run_start, distinct_keys = _sorted_runs(hashes.view("<u4"))
    run_ids = np.cumsum(is_run_start) - 1
    packed_counts = packed_counts[order]
    is_indexed = np.zeros(len(distinct_keys), bool)
    is_indexed[run_ids[packed_counts >= _INDEXED_FLAG]] = True
    counts = np.bincount(run_ids, packed_counts & _MAX_TRACKED_COUNT)
    quantized_freqs = np.empty(len(order), np.uint8)
    quantized_freqs[order] = (quantize_frequency(counts) * is_indexed)[run_ids]
    return parcels.select(["shard", "bucket"]).append_column(
        "grades", to_binary_array(quantized_freqs, bounds)
    )
