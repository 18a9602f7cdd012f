from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docklens.llm.packing import assemble_sequences, pack_pieces, plan_sequences
from docklens.llm.tokens import (
    CachingEncoder,
    read_vocabulary,
    tokenize_into_pieces,
    tokenizer_path,
)
from tests.llm.corpus import collect_multiset, documents, edge_case_rows, generate_text

EDGE_CASE_TEXTS = [
    "<|endoftext|> a<|endoftext|>b",
    "\x01 a\x01 \x01\x01",
    "e \u0301 e\u0301 ΟΔΟΣ İ\x85x",
]


def plan_from_lengths(lengths, capacity: int):
    return plan_sequences(np.bincount(np.array(lengths, int), minlength=capacity + 1))


def assert_gapless(packed_rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(vocabulary):
    path = tokenizer_path(vocabulary)
    encoder = CachingEncoder(read_vocabulary(path))
    tokenizer = Tokenizer.from_file(path)
    for texts in [
        [""],
        EDGE_CASE_TEXTS,
        [generate_text(1, 900), "\xa0"],
        [generate_text(2, 900)],
        [generate_text(2, 900)],
    ]:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None, database=None)
@given(st.integers(1, 60), st.lists(st.integers(0, 10**6), max_size=200))
def test_plan_assigns_each_piece_once_within_capacity(capacity, raw_lengths):
    lengths = [raw_length % capacity + 1 for raw_length in raw_lengths]
    assigned_counts = Counter()
    for pieces, n_sequences in plan_from_lengths(lengths, capacity):
        assert n_sequences > 0 and sum(pieces.elements()) <= capacity
        assigned_counts.update(list(pieces.elements()) * n_sequences)
    assert assigned_counts == Counter(lengths)


@pytest.mark.parametrize(
    "lengths, capacity, least",
    [
        ([3, 3, 2, 2, 2, 2], 7, 2),
        ([51, 27, 27, 26, 23, 23, 23] * 6, 100, 12),
        ([1] * 1000, 100, 10),
    ],
)
def test_complement_packing_is_optimal_where_best_fit_may_not_be(
    lengths, capacity, least
):
    assert (
        sum(pattern.sequences for pattern in plan_from_lengths(lengths, capacity))
        == least
    )


def test_padding_overhead_is_negligible_for_realistic_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 4096 + 1
    n_sequences = sum(pattern.sequences for pattern in plan_from_lengths(lengths, 4096))
    assert n_sequences <= 1.001 * lengths.sum() / 4096


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = edge_case_rows() + [
        (20, "a " * 63),
        (21, "a " * 64),
        *enumerate(EDGE_CASE_TEXTS, 22),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected[doc_id, piece_index, start, ids[start : start + 64].tobytes()] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, 1, 64), 64
    )
    assert collect_multiset(packed_df, "doc_id", "piece", "start", "ids") == expected
    pieces = packed_df.collect()
    assert_gapless(pieces, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_duplicate_pieces_get_distinct_slots_and_invalid_lengths_are_unassigned(spark):
    rows = [(length, "a", "b", "c") for length in [3] * 500 + [4] * 250 + [None, 0, 11]]
    pieces_df = spark.createDataFrame(
        rows, "length int, offset string, rank string, size string"
    )
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        11,
    }
    assert (
        len(packed_rows) == len(rows)
        and len({row.sequence_id for row in packed_rows}) == 250 + 1
    )
    assert_gapless([row for row in packed_rows if row.sequence_id is not None], 10)


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), tokenizer_path("word_bpe_49k.json"), 1, 64
    )
    assert pack_pieces(pieces_df, 64).collect() == []
