"""Word, character and repetition counts used by the text quality filters."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from docklens.llm.arrays import (
    to_binary_array,
    range_coverage_mask,
    is_first_occurrence,
    is_repeated,
    sizes_to_segment_ids,
    split_by_budget,
    factorize_rows,
    factorize_values,
)
from docklens.llm.words import TokenizedTexts
from docklens.session import register_module_by_value

register_module_by_value(__name__)

# UTF-8 leading bytes of each character class. Later classes take precedence where they overlap.
_CHAR_CLASSES = {
    "n_other_chars": bytes(range(0x80)).translate(None, string.whitespace.encode()),
    "n_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
}
COUNT_FIELDS = [
    "n_words",
    "word_chars",
    *_CHAR_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
]
# Ratios for which a high value indicates low-quality text, as (numerator, denominator) fields.
SHARES = {
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "symbols": ("n_symbols", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "punctuation": ("n_other_chars", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_runs": ("n_repeat_words", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
}
_BATCH_BYTES = 256 << 10


def text_counts(text: Column) -> Column:
    """Return a struct of exact counts over the full text, all 0 if it is null or has no words.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them. The latter
      breaks down into ``n_letters`` (a-z or non-ASCII), ``n_capitals``, ``n_digits``,
      ``n_symbols`` (``#*$%&|<>``), ``n_exclamations`` (``!?``) and ``n_other_chars``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_echo_words``: words identical to the preceding word.
    """
    count_udf = F.arrow_udf(
        _count_texts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )
    return count_udf(text.cast("string"))


def share(counts: Column, name: str) -> Column:
    """Return the named ratio from ``SHARES``, in [0, 1]. A text with no words yields 0."""
    numerator, denominator = SHARES[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _count_texts(texts: pa.Array) -> pa.Array:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    batch_counts = [
        _compute_counts(TokenizedTexts(texts[start:end]))
        for start, end in split_by_budget(sizes, _BATCH_BYTES)
    ]
    columns = [
        np.concatenate([counts[name] for counts in batch_counts])
        for name in COUNT_FIELDS
    ]
    return pa.StructArray.from_arrays(columns, COUNT_FIELDS)


def _compute_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    char_counts = _character_counts(words)
    return {
        "n_words": words.counts,
        "word_chars": sum(char_counts.values()),
        **char_counts,
        **_line_counts(words),
        **_repeat_counts(words),
    }


def _count_per_text(words: TokenizedTexts, text_idx: np.ndarray) -> np.ndarray:
    return np.bincount(text_idx, minlength=len(words.counts))


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_CHAR_CLASSES.values(), start=1):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(_CHAR_CLASSES) + 1
    n_texts = len(words.counts)
    bin_idx = np.repeat(np.arange(n_texts) * n_classes, np.diff(words.text_offsets))
    bin_idx += byte_to_class.take(words.data)
    histogram = np.bincount(bin_idx, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    return dict(zip(_CHAR_CLASSES, histogram.T[1:]))


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    offsets = np.concatenate([[0], np.flatnonzero(words.data == 0x0A) + 1])
    has_word = np.diff(np.searchsorted(words.starts, offsets)) > 0
    text_idx = np.searchsorted(words.text_offsets, offsets[:-1], "right")[has_word] - 1
    line_codes = factorize_values(to_binary_array(words.data, offsets))[has_word]
    is_duplicate = ~is_first_occurrence(
        factorize_rows(np.column_stack([text_idx, line_codes]))
    )
    return {
        "n_lines": _count_per_text(words, text_idx),
        "n_dup_lines": _count_per_text(words, text_idx[is_duplicate]),
    }


def _repeat_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    codes = words.codes()
    text_idx = sizes_to_segment_ids(words.counts).astype(np.int32)
    starts = words.window_starts(3)
    trigrams = np.column_stack(
        [text_idx[starts], codes[starts], codes[starts + 1], codes[starts + 2]]
    )
    repeat_starts = starts[is_repeated(factorize_rows(trigrams))]
    equals_previous = (codes[1:] == codes[:-1]) & (text_idx[1:] == text_idx[:-1])
    return {
        "n_repeat_words": _count_per_text(
            words,
            text_idx[range_coverage_mask(len(words), repeat_starts, repeat_starts + 3)],
        ),
        "n_echo_words": _count_per_text(words, text_idx[1:][equals_previous]),
    }
