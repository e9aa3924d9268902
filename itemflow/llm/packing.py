"""Pack document pieces into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Bins are filled one at a time with the best-fitting combination of the remaining lengths. Pieces of equal length
are interchangeable, so one global plan is computed from the length histogram, which has at most ``capacity`` rows
regardless of corpus size. This avoids leaving underfilled bins in each partition. Spark then ranks the pieces by
length and joins each rank to its slot in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.frames import broadcast_if_small
from itemflow.plans.materialize import saved
from itemflow.plans.positions import with_position


def find_best_fit_combination(
    lengths: list[int], counts: Mapping[int, int], free_capacity: int
) -> Counter:
    """Return the multiset of ``lengths`` with the largest sum that does not exceed ``free_capacity``.

    ``lengths`` must be sorted in ascending order, and each is used at most ``counts[length]`` times.

    This solves subset sum with a bitset: bit ``s`` of ``reachable`` is set if a subset of the pieces tried so far
    sums to ``s``. Longer pieces are tried first and the search stops at an exact fit, which saves short pieces for
    the bins that need them.
    """
    reachable = 1
    mask = (2 << free_capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, free_capacity)]):
        for _ in range(min(counts[length], free_capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> free_capacity:
            break
    combination = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(combination, num_bins)`` pairs that together cover every piece in the length histogram.

    Each bin starts with the longest remaining piece (Fleszar and Hindi, 2002), since long pieces are the hardest to
    place. A combination remains the best fit while its pieces are available, so it is repeated as often as possible.
    """
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = find_best_fit_combination(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= num_bins * copies
            if not remaining[length]:
                lengths.remove(length)
        yield combination, num_bins


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Return one row per combination and length, with its rank range, first sequence ID and first offset."""
    rows, first_sequence = [], 0
    for combination, num_bins in plan_bins(histogram, capacity):
        first_offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            rows.append(
                (length, first_sequence, first_offset, copies, num_bins * copies)
            )
            first_offset += length * copies
        first_sequence += num_bins
    *columns, piece_counts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    names = [
        "length",
        "first_sequence",
        "first_offset",
        "copies",
        "first_rank",
        "last_rank",
    ]
    return pa.table(
        [*columns, piece_counts.cumsum() - piece_counts + 1, piece_counts.cumsum()],
        names=names,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack pieces into sequences filled contiguously from 0, adding or replacing ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through, so drop the token IDs
    if you only need the plan. Pieces of equal length are ordered by ID, and duplicate rows get separate slots.
    Raises ``ValueError`` if any length is null or not between 1 and ``capacity``.
    """
    sort_cols = ["length", "doc_id", "piece", "number"]
    rows = pieces.select(
        *sort_cols[:-1],
        F.monotonically_increasing_id().alias(sort_cols[-1]),
        F.struct("*").alias("row"),
    )
    rows = saved(rows, "pieces")
    histogram = dict(
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} tokens long"
        )

    # Each combination exhausts a length or leaves too few pieces of it to repeat, so the capacity bounds the size of
    # the broadcast slot table.
    slots = F.broadcast(
        rows.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))
    )
    ranked = with_position(
        rows.select(*sort_cols), [F.col(name) for name in sort_cols], "rank"
    )
    assignments = ranked.join(slots, "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    assignments = assignments.selectExpr(
        "number",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    packed = rows.join(
        broadcast_if_small(assignments, sum(histogram.values())), "number"
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
