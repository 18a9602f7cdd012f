"""Token counts per field or section, computed by tokenizing each full document once.

Tokens can cross section boundaries, so tokenizing sections separately would produce different
tokens from those the model sees. Instead, each token's character span is joined to the section
spans, and an attribution rule assigns tokens that overlap several sections. The counts sum to the
document total.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm.arrays import (
    changes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    split_batches,
)
from docklens.llm.tokens import read_vocabulary
from docklens.session import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ATTRIBUTION_RULES = ("majority", "first", "last")

# Maps a text to the (name, start, end) of each of its sections.
SectionSplitter = Callable[[str], Iterable[tuple[str, int, int]]]

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_ARROW_SECTION_TYPE = pa.struct(
    {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_RESULT_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_shared long, doc_tokens long"
)
_BATCH_BYTES = 512 << 10
_FIRST_SENTENCE_PATTERN = re.compile(r"\s*.*?(?:[.!?](?=\s)|$)\s*", re.MULTILINE)
_PARAGRAPH_PATTERN = re.compile(r".+\s*")


def attribute_tokens(
    docs: DataFrame,
    sections: Column | SectionSplitter,
    ranks_file: str,
    rule: str = "majority",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count each document's tokens by section, using the byte-level vocabulary in ``ranks_file``.

    ``sections`` is an array column of (name, start, end), with zero-based character offsets (end
    exclusive), or a function that extracts them from a text. A token overlapping several sections
    is assigned to the one containing most of its characters (``majority``), or its ``first`` or
    ``last`` covered character. Ties go to the section listed first. A token containing only some
    of a character's bytes is treated as spanning the whole character.

    Returns one row per section: ``doc_id``, the ``section`` index, ``name``, ``start``, ``end``,
    ``n_tokens``, ``n_shared`` (tokens that also overlap another section, however they were
    assigned), and the document total ``doc_tokens``. An extra row with a null section counts
    unattributed tokens, if there are any or the document has no sections.

    Null texts are treated as empty, and long texts are not truncated. Sections may overlap and
    appear in any order. They are clipped to the text, and are empty if their bounds are null or
    reversed. Ids are passed through, and duplicate rows are counted separately. Empty input
    produces an empty result, and extra columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string")]
    if isinstance(sections, Column):
        columns.append(sections.cast(_SECTIONS_TYPE).alias("sections"))
    sectioner = None if isinstance(sections, Column) else sections
    spans = _TokenSpans(read_vocabulary(ranks_file), split_pattern)
    broadcast_spans = docs.sparkSession.sparkContext.broadcast(spans)
    return docs.select(columns).mapInArrow(
        partial(_attribute_batches, broadcast_spans, sectioner, rule), _RESULT_SCHEMA
    )


def lead_and_paragraphs(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield sections for the first sentence and each remaining line, with trailing whitespace."""
    lead_end = _FIRST_SENTENCE_PATTERN.match(text).end()
    if lead_end:
        yield "lead", 0, lead_end
    for paragraph in _PARAGRAPH_PATTERN.finditer(text, lead_end):
        yield "paragraph", *paragraph.span()


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the concatenated fields as ``text``, and their spans as ``sections``."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(F.struct(F.lit(name), start, start + F.length(value)))
        start += F.length(value) + len(separator)
    return df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).cast(_SECTIONS_TYPE).alias("sections"),
    )


class _TokenSpans:
    """Computes token character spans from the number of characters that start in each token."""

    def __init__(self, ranks: bytes, split_pattern: str):
        self._ranks = ranks
        self._split_pattern = split_pattern

    @cached_property
    def _tables(self) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        char_counts, starts_mid_char = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in ranks.items():
            is_continuation = [byte >> 6 == 0b10 for byte in token]
            char_counts[rank], starts_mid_char[rank] = is_continuation.count(
                False
            ), any(is_continuation[:1])
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self._split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, char_counts, starts_mid_char

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token start and end offsets in the concatenated texts, and token counts per text."""
        encoding, char_counts, starts_mid_char = self._tables
        encoded = [np.array(encoding.encode_ordinary(text), np.int32) for text in texts]
        ids = np.concatenate(encoded)
        offsets = sizes_to_offsets(char_counts[ids])
        return (
            offsets[:-1] - starts_mid_char[ids],
            offsets[1:],
            np.array(list(map(len, encoded))),
        )


def _attribute_batches(
    spans: Broadcast,
    sectioner: SectionSplitter | None,
    rule: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        texts = batch["text"].fill_null("").to_pylist()
        if sectioner:
            sections = pa.array(
                [list(sectioner(text)) for text in texts], pa.list_(_ARROW_SECTION_TYPE)
            )
        else:
            sections = batch["sections"]
        section_counts = pc.list_value_length(sections).fill_null(0).to_numpy()
        text_idx = sizes_to_segment_ids(section_counts)
        text_lengths = np.array(list(map(len, texts)))
        names, starts, ends = sections.flatten().flatten()
        ends = pc.if_else(starts.is_valid(), ends, 0).fill_null(0).to_numpy()
        starts = starts.fill_null(0).to_numpy().clip(0, text_lengths[text_idx])
        ends = ends.clip(starts, text_lengths[text_idx])

        token_starts, token_ends, doc_tokens = spans.value.of(texts)
        text_starts = sizes_to_offsets(text_lengths)[text_idx]
        n_assigned, n_shared = _allocate_tokens(
            token_starts, token_ends, starts + text_starts, ends + text_starts, rule
        )
        n_unassigned = doc_tokens - np.bincount(
            text_idx, n_assigned, len(texts)
        ).astype(np.int64)
        null_section_text_idx = np.flatnonzero(
            (n_unassigned > 0) | (section_counts == 0)
        )
        row_text_idx = np.append(text_idx, null_section_text_idx)
        section_idx = pa.array(
            np.arange(len(row_text_idx)),
            mask=np.arange(len(row_text_idx)) >= len(text_idx),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_text_idx),
                "section": pa.array(concat_ranges(0, section_counts), pa.int32()).take(
                    section_idx
                ),
                "name": names.take(section_idx),
                "start": pa.array(starts).take(section_idx),
                "end": pa.array(ends).take(section_idx),
                "n_tokens": np.append(n_assigned, n_unassigned[null_section_text_idx]),
                "n_shared": np.append(n_shared, np.zeros_like(null_section_text_idx)),
                "doc_tokens": doc_tokens[row_text_idx],
            }
        )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join sections to tokens and return each section's assigned and shared token counts."""
    first_token = np.searchsorted(token_ends, section_starts, "right")
    n_overlapping = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_token,
        0,
    )
    token_idx, section_idx = concat_ranges(
        first_token, n_overlapping
    ), sizes_to_segment_ids(n_overlapping)
    is_shared = np.bincount(token_idx)[token_idx] > 1
    token_idx, section_idx = token_idx[is_shared], section_idx[is_shared]

    overlap_starts = np.maximum(token_starts[token_idx], section_starts[section_idx])
    overlap_ends = np.minimum(token_ends[token_idx], section_ends[section_idx])
    sort_key = {
        "majority": overlap_starts - overlap_ends,
        "first": overlap_starts,
        "last": -overlap_ends,
    }[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    rejected_idx = section_idx[order][~changes(token_idx[order])]
    n_rejected, n_shared = (
        np.bincount(idx, minlength=len(section_starts))
        for idx in (rejected_idx, section_idx)
    )
    return n_overlapping - n_rejected, n_shared
