"""Exact substring deduplication using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half the minimum match length, so that every
   duplicate passage contains a whole block. These blocks form the index.
2. Probe the index with every rolling window of the same length. A block found at two or more
   positions is an anchor, and those positions are its hits.
3. Shuffle each anchor's hits and their context to one task, then extend them left and right by
   comparing the actual words. Hits are grouped rather than compared pairwise, so the cost is
   linear in the number of occurrences.
4. Merge overlapping or adjacent matches into maximal duplicate spans.

Hashes are used only to select candidates, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from docklens.llm.arrays import (
    range_coverage_mask,
    is_first_occurrence,
    is_repeated,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    factorize_rows,
    run_bounds,
    factorize_values,
)
from docklens.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, quantize_frequency
from docklens.llm.words import TokenizedTexts
from docklens.session import register_module_by_value

register_module_by_value(__name__)

# Anchors with more hits than this are spread across multiple tasks to limit skew.
HOT_ANCHOR_HITS = 2_000

# Contexts overlap, so a fully duplicated corpus shuffles about four times its text size.
_MATCH_GROUPS_PER_SHARD = 4
_NO_ANCHOR = np.iinfo(np.uint64).max
_HITS_SCHEMA = (
    "meeting long, shard long, start long, end long, is_known boolean, words binary"
)
_SPANS_SCHEMA = "shard long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    crowded_hits: int = HOT_ANCHOR_HITS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed``
    spans as zero-based word offsets (end exclusive), and the remaining ``text`` with its words
    joined by single spaces. All occurrences are removed, including the first, and duplicates are
    detected on the original input.

    Words are compared exactly, ignoring the whitespace between them. Null or empty texts have no
    words. Long texts are searched in full, including for duplicates within the same text. Ids are
    passed through, so null or duplicate ids are safe, and identical rows count as duplicates of
    each other. Empty input produces an empty result, and extra columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    block = (min_words + 1) // 2
    corpus = ShardedCorpus(docs, shard_bytes)
    frequencies = corpus.frequencies(partial(_hash_rolling_windows, block))
    hits = corpus.visit(
        frequencies,
        partial(_hits_with_context, block, min_words, crowded_hits),
        _HITS_SCHEMA,
    )
    spans = hits.groupBy("meeting").applyInArrow(
        lambda group: _extend_matches(group, min_words), _SPANS_SCHEMA
    )
    return corpus.visit(spans, _remove_spans, _RESULT_SCHEMA)


def _hash_rolling_windows(block: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each rolling window's hash and whether it is block-aligned within its document."""
    words = TokenizedTexts(docs["text"])
    offset_in_text = concat_ranges(0, np.maximum(words.counts - block + 1, 0))
    return (
        words.window_hashes(words.window_starts(block), block),
        offset_in_text % block == 0,
    )


def _hits_with_context(
    block: int, min_words: int, crowded_hits: int, shard: Shard
) -> pa.Table:
    """Return a shard's anchor hits, each with the context that a match containing it could cover.

    Each window of ``min_words`` words is keyed by its minimum anchor hash. The key depends only on
    the window's content, so identical windows reach the same group. Windows with a hot anchor are
    keyed by their own hash instead. Identical contexts within a shard are all flagged as known
    duplicates, and only the first includes its text.
    """
    words = TokenizedTexts(shard.docs["text"])
    probe_starts = words.window_starts(block)
    hashes = words.window_hashes(probe_starts, block)
    quantized_freqs = np.zeros(len(words), np.uint8)
    quantized_freqs[probe_starts] = shard.grades(hashes)
    anchors = np.full(len(words) + min_words, _NO_ANCHOR)
    anchors[probe_starts] = np.where(
        quantized_freqs[probe_starts] > 0, hashes >> 1, _NO_ANCHOR
    )

    probes_per_window = min_words - block + 1
    window_starts = words.window_starts(min_words)
    cumulative_hits = sizes_to_offsets(quantized_freqs > 0)
    window_starts = window_starts[
        cumulative_hits[window_starts + probes_per_window]
        > cumulative_hits[window_starts]
    ]
    anchor_idx = _window_argmin(anchors, window_starts, probes_per_window)
    shuffle_keys = anchors[anchor_idx]
    is_hot = quantized_freqs[anchor_idx] > quantize_frequency(crowded_hits)
    if is_hot.any():
        shuffle_keys[is_hot] = words.window_hashes(window_starts[is_hot], min_words)

    bounds = run_bounds(anchor_idx, shuffle_keys)
    starts = window_starts[bounds[:-1]]
    ends = window_starts[bounds[1:] - 1] + min_words
    text = words.data.tobytes()
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    contexts = pa.array([text[start:end] for start, end in byte_ranges], pa.binary())
    context_codes = factorize_values(contexts)
    is_first = is_first_occurrence(context_codes)
    match_groups = (
        shuffle_keys[bounds[:-1]] % np.uint64(shard.total * _MATCH_GROUPS_PER_SHARD)
    ).astype(np.int64)
    return pa.table(
        {
            "meeting": np.where(is_first, match_groups, shard.number),
            "shard": np.full(len(starts), shard.number),
            "start": starts,
            "end": ends,
            "is_known": is_repeated(context_codes),
            "words": pc.if_else(is_first, contexts, b""),
        }
    )


def _window_argmin(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the index in ``values`` of each window's minimum, taking the first on ties."""
    min_idx = starts.copy()
    min_values = values[starts]
    for offset in range(1, width):
        candidate = values[starts + offset]
        is_smaller = candidate < min_values
        min_idx[is_smaller], min_values[is_smaller] = (
            starts[is_smaller] + offset,
            candidate[is_smaller],
        )
    return min_idx


def _extend_matches(hits: pa.Table, min_words: int) -> pa.Table:
    """Extend hits into spans in which every window of ``min_words`` words also occurs elsewhere."""
    words = TokenizedTexts(hits["words"])
    window_starts = words.window_starts(min_words)
    codes = np.concatenate([words.codes(), np.zeros(min_words, np.int32)])
    window_starts = window_starts[
        is_repeated(
            factorize_rows(sliding_window_view(codes, min_words)[window_starts])
        )
    ]
    window_hit_idx = sizes_to_segment_ids(words.counts)[window_starts]
    bounds = run_bounds(window_hit_idx, window_starts - np.arange(len(window_starts)))
    span_hit_idx = window_hit_idx[bounds[:-1]]
    shift = hits["start"].to_numpy()[span_hit_idx] - words.bounds[span_hit_idx]
    spans = {
        "shard": hits["shard"].to_numpy()[span_hit_idx],
        "start": window_starts[bounds[:-1]] + shift,
        "end": window_starts[bounds[1:] - 1] + shift + min_words,
    }
    known_duplicates = hits.filter(hits["is_known"])
    return pa.table(
        {
            name: np.append(values, known_duplicates[name])
            for name, values in spans.items()
        }
    )


def _remove_spans(shard: Shard) -> pa.Table:
    words = TokenizedTexts(shard.docs["text"])
    is_removed = range_coverage_mask(
        len(words), shard.mail["start"].to_numpy(), shard.mail["end"].to_numpy()
    )
    retained_offsets = sizes_to_offsets(~is_removed)[words.bounds]
    retained_words = pa.ListArray.from_arrays(
        retained_offsets.astype(np.int32), words.strings().filter(~is_removed)
    )

    text_idx = sizes_to_segment_ids(words.counts)
    bounds = run_bounds(text_idx, is_removed)
    is_span = is_removed[bounds[:-1]]
    starts = bounds[:-1][is_span]
    ends = bounds[1:][is_span]
    text_starts = words.bounds[text_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    span_offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
    return pa.table(
        {
            "doc_id": pc.struct_field(shard.docs["doc"], "doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "text": pc.binary_join(retained_words, b" ").view(pa.string()),
        }
    )
