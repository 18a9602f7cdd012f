"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docklens.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    split_by_budget,
    concat_ranges,
    split_batches,
)
from docklens.llm.words import TokenizedTexts
from docklens.session import register_module_by_value

register_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")

_MAX_DEFINITION_BYTES = 64 << 20
_CACHE_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_SPLIT_BYTES = 256 << 10
_WORDS_PER_CALL = 256
# Delimits words batched into one call. If a word contains it, the batch is encoded word by word.
_WORD_SEPARATOR = "\x01"
_WHITESPACE_PROBE = "  It's one\n\ntest,\t. 12 \r\n é\x0bend\x0c "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file small enough to broadcast, so executors need no local copy."""
    if Path(path).stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token
    offset in the document, its ``length``, and the ``ids`` as little-endian unsigned 32-bit
    integers. Every piece except a document's last is full. A null or empty text yields only the
    EOS token. Document ids are passed through, and duplicate rows produce duplicate pieces. Extra
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(read_vocabulary(tokenizer_file))
    )
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(
        partial(_tokenize_batches, encoder, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    encoder: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        ids, offsets = encoder.value.encode(batch["text"].fill_null(""))
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        text_idx = sizes_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        bounds = np.append(
            sizes_to_offsets(token_counts)[text_idx] + piece_idx * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "ids": to_binary_array(ids, bounds),
            }
        )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace.

    Workers reuse broadcast values, so the size-limited cache persists across tasks.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        self._memo = pa.table(
            {name: pa.array([], pa.binary()) for name in ("word", "ids")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and each text's offset."""
        if self._drops_white_space:
            sizes = pc.binary_length(texts).to_numpy()
            chunks = (
                TokenizedTexts(texts[start:end])
                for start, end in split_by_budget(sizes, _SPLIT_BYTES)
            )
            strings, counts = zip(
                *[(words.strings(), words.counts) for words in chunks]
            )
            dict_encoded = pc.dictionary_encode(pa.concat_arrays(strings))
            data, offsets = flatten_binary_array(
                self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[sizes_to_offsets(np.concatenate(counts))]
        else:
            data, offsets = flatten_binary_array(self._encode_each(texts.to_pylist()))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        per_word_ids = [
            token_id
            for word in _WHITESPACE_PROBE.split()
            for token_id in self._ids(word)
        ]
        return (
            per_word_ids == list(self._ids(_WHITESPACE_PROBE))
            and len(self._ids(_WORD_SEPARATOR)) == 1
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _encode_together(self, words: list[str]) -> pa.Array:
        ids = self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""]))
        separator_idx = np.flatnonzero(ids == ids[-1])
        if len(separator_idx) != len(words):
            return self._encode_each(words)
        bounds = np.append(0, separator_idx - np.arange(len(words)))
        return to_binary_array(np.delete(ids, separator_idx), bounds)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, encoding misses and caching them if space allows."""
        match_idx = pc.index_in(self._memo["word"], value_set=words)
        hit_idx = match_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        new_ids = [
            self._encode_together(
                new_words[start : start + _WORDS_PER_CALL].cast("string").to_pylist()
            )
            for start in range(0, len(miss_idx), _WORDS_PER_CALL)
        ]
        cached_ids = self._memo["ids"].filter(match_idx.is_valid()).combine_chunks()
        if new_ids and self._memo.nbytes < _CACHE_BYTES:
            new_entries = pa.table(
                {"word": new_words, "ids": pa.concat_arrays(new_ids)}
            )
            self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.argsort(np.append(hit_idx, miss_idx))
        )
