"""Shingle sets and exact Jaccard distances for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from docklens.llm.arrays import (
    is_first_occurrence,
    is_repeated,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    factorize_rows,
)
from docklens.llm.words import TokenizedTexts
from docklens.session import register_module_by_value

register_module_by_value(__name__)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Shingle ``width`` in words, and the minimum Jaccard similarity (``percent``) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    @property
    def radius(self) -> float:
        """Maximum Jaccard distance for a match, plus a rounding tolerance. Used only for bounds."""
        return 1 - self.percent / 100 + 1e-9


class ShingleSets:
    """The distinct shingles of each text, after ASCII lowercasing.

    A text shorter than the shingle width forms a single shingle. Text ``t`` has ``sizes[t]``
    shingles, and ``owner`` maps each shingle to its text index.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, similarity: Similarity):
        self.similarity = similarity
        width = similarity.width
        self.words = TokenizedTexts(pc.ascii_lower(texts))
        word_counts = self.words.counts
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(self.words.bounds[:-1], shingle_counts)
        text_idx = sizes_to_segment_ids(shingle_counts)

        padded = np.insert(
            self.words.codes(), np.repeat(self.words.bounds[1:], width), -1
        )
        padded = np.append(padded, np.full(width, -1, padded.dtype))
        codes = factorize_rows(
            sliding_window_view(padded, width)[starts + text_idx * width]
        )
        keep_mask = ~is_repeated(codes)
        repeated_idx = np.flatnonzero(~keep_mask)
        keep_mask[repeated_idx] = is_first_occurrence(
            factorize_rows(np.c_[text_idx[repeated_idx], codes[repeated_idx]])
        )

        self._starts = starts[keep_mask]
        self._codes = codes[keep_mask]
        self.owner = text_idx[keep_mask]
        self.sizes = np.bincount(self.owner, minlength=len(word_counts))

    def hashes(self) -> np.ndarray:
        """Return a hash for each shingle that is stable across batches."""
        widths = np.minimum(self.words.counts, self.similarity.width)[self.owner]
        return self.words.window_hashes(self._starts, widths)

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise Jaccard distance and match matrices for two arrays of text indices.

        Every text must contain at least one word.
        """
        entries = self._entries(left), self._entries(right)
        common_codes = np.intersect1d(entries[0][1], entries[1][1])
        intersection = np.zeros((len(left), len(right)), np.int64)
        chunk_size = _MATRIX_CELLS // max(len(left), len(right)) + 1
        for start in range(0, len(common_codes), chunk_size):
            a = _incidence_matrix(
                len(left), *entries[0], common_codes[start : start + chunk_size]
            )
            b = _incidence_matrix(
                len(right), *entries[1], common_codes[start : start + chunk_size]
            )
            intersection += (a @ b.T).astype(np.int64)
        union = self.sizes[left, None] + self.sizes[right] - intersection
        return (
            1 - intersection / union,
            100 * intersection >= self.similarity.percent * union,
        )

    @cached_property
    def _shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the shingles that occur in multiple texts, and each text's offset into them."""
        is_shared = is_repeated(self._codes)
        sizes = np.bincount(self.owner[is_shared], minlength=len(self.sizes))
        return self._codes[is_shared], sizes_to_offsets(sizes)

    def _entries(self, text_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = self._shared
        sizes = offsets[text_idx + 1] - offsets[text_idx]
        return (
            sizes_to_segment_ids(sizes),
            codes[concat_ranges(offsets[text_idx], sizes)],
        )


def _incidence_matrix(
    n_rows: int, row_idx: np.ndarray, codes: np.ndarray, column_codes: np.ndarray
) -> np.ndarray:
    """Build a binary text-by-shingle matrix, with 1 where the text contains the shingle."""
    col_idx = np.searchsorted(column_codes, codes).clip(max=len(column_codes) - 1)
    found = column_codes[col_idx] == codes
    matrix = np.zeros((n_rows, len(column_codes)), np.float32)
    matrix[row_idx[found], col_idx[found]] = 1
    return matrix
