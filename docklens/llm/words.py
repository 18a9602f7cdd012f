"""Tokenize batches of texts into words by splitting on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docklens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
    single_chunk,
    factorize_values,
)
from docklens.session import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    ``data`` holds the UTF-8 bytes of the texts, each followed by a newline, and ``text_offsets``
    holds their start offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has
    ``counts[t]`` words starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = single_chunk(texts).cast(pa.binary()).fill_null(b"")
        self.data, self.text_offsets = flatten_binary_array(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        self._edges = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts, self.ends = self._edges.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        gaps_and_words = to_binary_array(self.data, np.concatenate([[0], self._edges]))
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers. Codes are only valid within this batch."""
        return factorize_values(self.strings())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each word n-gram, stable across batches."""
        size = len(self) + 1
        powers = np.cumprod(np.full(size, _GOLDEN_GAMMA))
        inverse_powers = np.cumprod(
            np.full(size, pow(int(_GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(self._hashes() * powers[:-1], out=prefix_sums[1:])
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word's length and full content, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                mix64(blocks) + remaining_bytes.astype(np.uint64) * _GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.repeat(
            self.starts[long_words], tail_counts
        ) + 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            tail_starts, np.repeat(self.ends[long_words], tail_counts) - tail_starts
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes
