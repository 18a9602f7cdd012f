"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer
ID (the ``name`` column). Each document becomes a shorter sequence of IDs, whose adjacent pairs get
IDs in the same way until one remains. Two documents get the same final ID if and only if their
texts are equal: hashes are used only to partition blocks, never to test equality.

The text is shuffled once. Each later level shuffles 16 bytes per pair and halves the row count.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    is_first_occurrence,
    is_repeated,
    sizes_to_segment_ids,
    concat_ranges,
    split_batches,
    factorize_values,
)
from docklens.llm.rows import (
    DOCUMENT_KEY_TYPE,
    document_key,
    skew_aware_left_join,
    select_documents,
    stepwise,
)
from docklens.llm.words import is_space
from docklens.session import register_module_by_value
from docklens.sources.scratch import materialize, materialize_with_metrics

register_module_by_value(__name__)

BLOCK_BYTES = 2048

_PAIR_BYTES = 16
_BATCH_BYTES = 8 << 20
# A block ID packs the level, the hash bucket, and the block's rank within that bucket.
_BUCKET_BITS = 20
_RANK_BITS = 32
_BLOCKS_SCHEMA = (
    f"doc {DOCUMENT_KEY_TYPE}, position long, is_whole boolean, sha256 binary, block binary, "
    f"has_twins boolean, twin_doc {DOCUMENT_KEY_TYPE}, twin_position long"
)


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after collapsing whitespace runs to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ID in its group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalized text, the group's ``identity``
    and the row key ``doc``.

    Null text is treated as empty, and empty texts form a regular group. Leading and trailing
    whitespace is not trimmed, and texts are compared in full regardless of length. Exactly one row
    per group is kept, even with duplicate rows or IDs; a row with a null ID is kept only if all IDs
    in its group are null. Empty input gives an empty result, and extra columns are ignored.
    """
    identities = compute_document_identities(docs, block_bytes)
    groups = identities.groupBy("identity").agg(
        F.min("doc").alias("first"), F.sum("repeats").alias("group_size")
    )
    members = skew_aware_left_join(
        identities, groups, ["identity"], weight="group_size", spread="doc"
    )
    return members.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "doc.doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("doc") == F.col("first")) & (F.col("repeat") == 1)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "identity",
        "doc",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns unchanged."""
    deduplicated = exact_duplicates(docs, block_bytes).filter("kept")
    return select_documents(docs, deduplicated, document_key("text"))


def compute_document_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the ``identity``, ``sha256`` and row count (``repeats``) of each ``doc``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = docs.select(document_key("text"), F.col("text").cast("string"))
    blocks = _split_in_stable_order(texts, partial(_split_text_blocks, block_bytes))
    with stepwise(docs.sparkSession, "block-names") as scratch_dir:
        levels = []
        for level in count():
            block_ids, metrics = materialize_with_metrics(
                _assign_block_ids(blocks, level),
                scratch_dir,
                open=F.count_if(~F.col("is_whole")),
            )
            levels.append(block_ids)
            if not metrics["open"]:
                break
            blocks = _split_in_stable_order(
                _collect_block_id_sequences(block_ids), _pair_blocks
            )
        final_ids = _resolve_duplicate_block_ids(
            reduce(DataFrame.union, levels), whole=True
        )
        digests = levels[0].filter(F.col("position") == 0).select("doc", "sha256")
        combined = digests.unionByName(
            final_ids.select("doc", "name"), allowMissingColumns=True
        )
        return materialize(
            combined.groupBy("doc").agg(
                F.max("name").alias("identity"),
                F.max("sha256").alias("sha256"),
                F.count("sha256").alias("repeats"),
            )
        )


def _split_in_stable_order(docs: DataFrame, split_fn: Callable) -> DataFrame:
    """Sort, then split, so a retried task picks the same duplicate block to hold the bytes."""
    return docs.sortWithinPartitions("doc").mapInArrow(split_fn, _BLOCKS_SCHEMA)


def _assign_block_ids(blocks: DataFrame, level: int) -> DataFrame:
    """Replace blocks with IDs. Duplicates without bytes are spread across buckets and get null."""
    has_bytes = F.col("block").isNotNull()
    partition_hash = F.when(has_bytes, F.xxhash64("block")).otherwise(
        F.xxhash64("doc", "position")
    )
    bucket = F.pmod(partition_hash, F.lit(1 << _BUCKET_BITS)) + (level << _BUCKET_BITS)
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("block"))
    return (
        blocks.withColumns({"level": F.lit(level), "bucket": bucket})
        .withColumn("name", F.when(has_bytes, F.shiftleft("bucket", _RANK_BITS) + rank))
        .drop("block", "bucket")
    )


def _resolve_duplicate_block_ids(block_ids: DataFrame, whole: bool) -> DataFrame:
    """Fill in duplicates' IDs and return ``(doc, position, name)`` where ``is_whole == whole``."""
    selected = block_ids.filter(F.col("is_whole") == whole)
    originals = block_ids.filter("has_twins").select(
        "level",
        F.col("doc").alias("twin_doc"),
        F.col("position").alias("twin_position"),
        "name",
    )
    duplicates = (
        selected.filter(F.col("name").isNull())
        .drop("name")
        .join(originals.distinct(), ["level", "twin_doc", "twin_position"])
    )
    columns = ["doc", "position", "name"]
    return (
        selected.filter(F.col("name").isNotNull())
        .select(columns)
        .union(duplicates.select(columns))
    )


def _collect_block_id_sequences(block_ids: DataFrame) -> DataFrame:
    """Collect the ordered block IDs (``names``) of each document that still has multiple blocks."""
    sorted_blocks = F.sort_array(F.collect_set(F.struct("position", "name")))
    return (
        _resolve_duplicate_block_ids(block_ids, whole=False)
        .groupBy("doc")
        .agg(sorted_blocks["name"].alias("names"))
    )


def _split_text_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        data, offsets = _normalize_whitespace(
            *flatten_binary_array(batch["text"].fill_null(""))
        )
        digests = [
            hashlib.sha256(data[start:end]).digest() for start, end in pairwise(offsets)
        ]
        yield _split_into_blocks(
            batch["doc"], data, offsets, block_bytes, pa.array(digests, pa.binary())
        )


def _pair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["names"].flatten()
        offsets = batch["names"].offsets.to_numpy()
        data = block_ids.to_numpy().astype(">i8").view(np.uint8)
        offsets = 8 * (offsets - offsets[0]).astype(np.int64)
        yield _split_into_blocks(
            batch["doc"], data, offsets, _PAIR_BYTES, pa.nulls(len(batch), pa.binary())
        )


def _normalize_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_whitespace = is_space(data)
    is_redundant = np.zeros(len(data) + 1, bool)
    is_redundant[1:-1] = is_whitespace[1:] & is_whitespace[:-1]
    is_redundant[offsets] = False
    normalized = np.where(is_whitespace, np.uint8(0x20), data)[~is_redundant[:-1]]
    return normalized, offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets)


def _split_into_blocks(
    docs: pa.Array,
    data: np.ndarray,
    offsets: np.ndarray,
    block_bytes: int,
    digests: pa.Array,
) -> pa.RecordBatch:
    """Split documents into one row per block. An empty document gets a single row.

    Only a block's first occurrence in a batch holds the bytes, and its duplicates reference it.
    This limits skew: even a very common block reaches its sort task only once per batch.
    """
    block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
    doc_index = sizes_to_segment_ids(block_counts)
    position = concat_ranges(0, block_counts)
    blocks = to_binary_array(
        data, np.append(offsets[doc_index] + position * block_bytes, len(data))
    )
    codes = factorize_values(blocks)
    is_first = is_first_occurrence(codes)
    first_index = np.flatnonzero(is_first)[codes]
    return pa.record_batch(
        {
            "doc": docs.take(doc_index),
            "position": position,
            "is_whole": block_counts[doc_index] == 1,
            "sha256": digests.take(pa.array(doc_index, mask=position > 0)),
            "block": pc.if_else(is_first, blocks, pa.scalar(None, pa.binary())),
            "has_twins": is_first & is_repeated(codes),
            "twin_doc": docs.take(pa.array(doc_index[first_index], mask=is_first)),
            "twin_position": pa.array(position[first_index], mask=is_first),
        }
    )
