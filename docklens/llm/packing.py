"""Bin-pack document pieces into as few training sequences as possible, preferring exact fits.

Pieces of equal length are interchangeable, so planning uses a length histogram whose size depends
only on the sequence capacity, not on the corpus. Each sequence starts with the longest remaining
piece, and a subset-sum index over one, two and three lengths finds pieces that fill it exactly.
That pattern is repeated as often as the counts allow. Leftovers are packed by best-fit decreasing.

Spark then ranks the pieces within each length and joins them to their slots in the plan.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm.rows import get_shuffle_partitions, row_struct
from docklens.operators.scans import SLICE_ROWS, with_preceding_aggregates
from docklens.sources.scratch import materialize

_MAX_BROADCAST_SLOTS = 500_000
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "abreast",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences with that layout."""

    pieces: Counter
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, laying pieces out contiguously from 0.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows
    each get their own position, and the assignment is deterministic. Both columns are null when
    ``length`` is null or outside 1 to ``capacity``. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    keyed = materialize(
        pieces.select(
            row_struct(pieces),
            F.when(length.between(1, capacity), length).alias("size"),
        )
    )
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in keyed.groupBy("size").count().dropna().collect():
        counts[size] = count

    spark = pieces.sparkSession
    slot_rows = np.array(list(_iter_slots(plan_sequences(counts))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(list(slot_rows.T), _SLOT_COLUMNS))
    if len(slot_rows) <= _MAX_BROADCAST_SLOTS:
        slots = F.broadcast(slots)

    # Duplicate rows hash to the same slice, and their relative order does not affect the result.
    row_hash = F.xxhash64("row")
    num_slices = max(get_shuffle_partitions(spark), int(counts.max()) // SLICE_ROWS)
    ranked = with_preceding_aggregates(
        keyed,
        ["size"],
        row_hash,
        F.pmod(row_hash, F.lit(num_slices)),
        rank=(F.sum, F.lit(1)),
    )
    rank = F.coalesce("rank", F.lit(0))
    size = F.col("size")
    in_rank_range = rank.between(F.col("first_rank"), F.col("end_rank") - 1)
    return (
        ranked.join(slots, (size == F.col("slot_length")) & in_rank_range, "left")
        .withColumn("place", rank - F.col("first_rank"))
        .select(
            "row.*",
            (F.col("first_sequence") + F.expr("place div abreast")).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + F.col("place") % F.col("abreast") * size).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.aggregate(
                sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length ``n`` up to the capacity."""
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    patterns = []
    leftovers = {}
    for length in range(capacity, 0, -1):
        while inventory.counts[length] and (pieces := inventory.full_sequence(length)):
            num_sequences = min(
                int(inventory.counts[size]) // count for size, count in pieces.items()
            )
            patterns.append(PackingPattern(pieces, num_sequences))
            for size, count in pieces.items():
                inventory.take(size, count * num_sequences)
        if inventory.counts[length]:
            leftovers[length] = int(inventory.counts[length])
            inventory.take(length, leftovers[length])
    return patterns + _best_fit_decreasing(leftovers, capacity)


class _PieceInventory:
    """Remaining piece counts, with a subset-sum index over their lengths.

    ``_ways[k, s]`` counts the ordered choices of ``k`` available lengths that sum to ``s``.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._ways = np.zeros((4, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for num_pieces in (1, 2, 3):
            for length in np.flatnonzero(counts):
                self._ways[num_pieces, length:] += self._ways[num_pieces - 1, :-length]

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces of ``length``, dropping it from the index once exhausted."""
        self.counts[length] -= count
        if not self.counts[length]:
            for num_pieces, binomials in enumerate([(1,), (2, 1), (3, 3, 1)], start=1):
                for multiplicity, coefficient in enumerate(binomials, start=1):
                    shift = multiplicity * length
                    self._ways[num_pieces, shift:] -= (
                        coefficient * self._ways[num_pieces - multiplicity, :-shift]
                    )

    def full_sequence(self, first_length: int) -> Counter | None:
        """Return piece counts for an exact fit starting with ``first_length``, or None if not found.

        Greedily adds the longest piece that fits until at most three pieces can fill the gap.
        """
        available = self.counts.copy()
        pieces = Counter()
        gap = len(self.counts) - 1
        candidates = [first_length]
        while len(candidates):
            longest = int(candidates[-1])
            count = min(int(available[longest]), max(gap // longest - 3, 1))
            pieces[longest] += count
            available[longest] -= count
            gap -= count * longest
            for num_pieces in range(4):
                if (
                    complement := self._complement(gap, num_pieces, 1, available)
                ) is not None:
                    return pieces + Counter(complement)
            candidates = np.flatnonzero(available[:gap])
        return None

    def _complement(
        self, gap: int, num_pieces: int, min_length: int, available: np.ndarray
    ) -> list[int] | None:
        """Find ``num_pieces`` available lengths of at least ``min_length`` that sum to ``gap``.

        Tries the most even split first, which saves short pieces for small gaps.
        """
        if not self._ways[num_pieces, gap]:
            return None
        if num_pieces <= 1:
            return [gap] * num_pieces if not num_pieces or available[gap] else None
        candidates = np.arange(gap // num_pieces, min_length - 1, -1)
        is_viable = (available[candidates] > 0) & (
            self._ways[num_pieces - 1, gap - candidates] > 0
        )
        for length in candidates[is_viable].tolist():
            available[length] -= 1
            other_lengths = self._complement(
                gap - length, num_pieces - 1, length, available
            )
            available[length] += 1
            if other_lengths is not None:
                return [length, *other_lengths]
        return None


def _best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, treating sequences with the same layout as one group."""

    def get_gap(group: tuple[int, PackingPattern]) -> int:
        return group[0]

    groups: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, length, key=get_gap)
            gap, target = (
                groups.pop(index)
                if index < len(groups)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_sequence = min(gap // length, remaining)
            num_sequences = min(target.sequences, remaining // per_sequence)
            extended = PackingPattern(
                target.pieces + Counter({length: per_sequence}), num_sequences
            )
            insort(groups, (gap - per_sequence * length, extended), key=get_gap)
            if target.pieces and num_sequences < target.sequences:
                insort(
                    groups,
                    (
                        gap,
                        PackingPattern(target.pieces, target.sequences - num_sequences),
                    ),
                    key=get_gap,
                )
            remaining -= num_sequences * per_sequence
    return [pattern for _, pattern in groups]


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of piece ranks to their positions."""
    next_rank, sequence_id = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, per_sequence in pieces.items():
            end_rank = next_rank[length] + per_sequence * num_sequences
            yield length, next_rank[length], end_rank, per_sequence, sequence_id, offset
            next_rank[length] = end_rank
            offset += per_sequence * length
        sequence_id += num_sequences
