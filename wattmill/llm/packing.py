"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous passes.

Each pass range-partitions and sorts the pending pieces together with the gaps (free space) of the open sequences,
by descending size. In that order, each piece should be assigned the smallest gap that fits it and that no larger
piece has taken. This is equivalent to bracket matching, with gaps as opening and pieces as closing brackets, so it
needs no sequential scan. A row's nesting level is computed from its rank and the size histogram, and each piece is
matched to the preceding gap on its level. Pieces that compete for a gap have different ranks, and therefore
different levels. The gap sizes are then updated, and unmatched pieces carry over to the next pass.

A pass opens only as many sequences as the pending pieces provably need. Only counts by size are collected to the
driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from wattmill.llm.pieces import SEQUENCE_LENGTH
from wattmill.llm.staging import stage
from wattmill.operators.frames import create_literal_frame, union_all

# `monotonically_increasing_id` stores the partition ID above this many low bits.
_PARTITION_ID_SHIFT = 33
_NEW_SEQUENCES = -1


class _Run(NamedTuple):
    """A run of equal-sized pieces or gaps in one range partition, with its position in the sweep.

    Attributes:
        first: The ``place`` value of the run's first row.
        step: The run's index in the sweep.
        depth: The nesting level before the run.
        floor: The lowest level that the sweep reaches later. Slots at or below it are never used.
        slots: The number of pieces each gap can accept in this pass.
    """

    size: int
    is_gap: bool
    part: int
    first: int
    step: int
    depth: int
    floor: int
    slots: int


_RUN_COLUMNS = dict.fromkeys(_Run._fields, "bigint") | {"is_gap": "boolean"}


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row to a sequence by its ``length``, using best fit to keep the number of sequences low.

    Ties in length are broken by a hash of the row, so the packing does not depend on how the input is partitioned.
    Duplicate rows are each packed. A length that is null or outside 1 to ``capacity`` raises an error.

    Returns:
        The input rows with ``sequence_id`` and ``offset`` (contiguous from 0), replacing any columns of those names.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = col("length").cast("bigint")
    checked = when(size.between(1, capacity), size).otherwise(
        raise_error(f"lengths must be from 1 to {capacity}")
    )
    indexed_df = stage(
        pieces.select(
            struct("*").alias("row"),
            checked.alias("size"),
            xxhash64(to_json(struct("*"))).alias("rank"),
            monotonically_increasing_id().alias("id"),
        )
    )
    entries_df = indexed_df.select("size", lit(False).alias("is_gap"), "rank", "id")
    assigned_dfs, n_sequences, n_pending = [], 0, None
    while n_pending != 0:
        sorted_df = stage(_range_partition_and_sort(entries_df))
        counts_df = sorted_df.groupBy("size", "is_gap", "part").agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
        runs, n_new, n_pending = _plan_sweep(counts_df.collect(), capacity, n_sequences)
        sorted_df = sorted_df.unionByName(
            _create_empty_sequences(sorted_df, n_sequences, n_new, capacity)
        )
        matches_df = stage(_match_pieces_to_gaps(sorted_df, runs))
        assigned_dfs.append(matches_df.filter(col("sequence_id").isNotNull()))
        pending_df = matches_df.filter(isnull("sequence_id")).select(
            "size", lit(False).alias("is_gap"), "rank", "id"
        )
        entries_df = pending_df.unionByName(
            _compute_remaining_gaps(sorted_df.filter("is_gap"), assigned_dfs[-1])
        )
        n_sequences += n_new

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "rank", "id"
    )
    offset = F.sum("size").over(sequence_window) - col("size")
    assignments_df = union_all(assigned_dfs).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return indexed_df.join(assignments_df, "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces from `tokenize_and_split` into training sequences.

    Returns:
        One row per sequence: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in
        order, for building an attention mask.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _range_partition_and_sort(entries_df: DataFrame) -> DataFrame:
    sort_keys = [desc("size"), desc("is_gap"), "rank", "id"]
    sorted_df = entries_df.orderBy(*sort_keys).withColumn(
        "place", monotonically_increasing_id()
    )
    return sorted_df.withColumn("part", shiftright("place", _PARTITION_ID_SHIFT))


def _create_empty_sequences(
    sorted_df: DataFrame, first_id: int, n_sequences: int, capacity: int
) -> DataFrame:
    return sorted_df.sparkSession.range(first_id, first_id + n_sequences).withColumns(
        {
            "size": lit(capacity),
            "is_gap": lit(True),
            "rank": lit(0),
            "place": col("id"),
            "part": lit(_NEW_SEQUENCES),
        }
    )


def _plan_sweep(
    counts: list[Row], capacity: int, first_id: int
) -> tuple[list[_Run], int, int]:
    """Return the runs, the number of sequences to open, and the number of pieces still pending after the pass.

    ``counts`` has one row per piece size and per gap size, plus one wherever a partition boundary splits a size.
    """
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for size, is_gap, _, _, n in counts:
        (gap_counts if is_gap else piece_counts)[size] += n
    n_new = _estimate_min_sequences(piece_counts, gap_counts)
    longest_fit = np.maximum.accumulate(
        np.where(piece_counts > 0, np.arange(capacity + 1), 0)
    ).tolist()

    sorted_counts = sorted(
        [*counts, (capacity, True, _NEW_SEQUENCES, first_id, n_new)],
        key=lambda run: (-run[0], -run[1], run[2]),
    )
    runs, depths = [], [0]
    for step, (size, is_gap, part, first, n) in enumerate(sorted_counts):
        # Size the slots for the longest piece that fits, so that no assignment can overflow the gap.
        slots = size // longest_fit[size] if longest_fit[size] else 0
        runs.append(_Run(size, is_gap, part, first, step, depths[-1], 0, slots))
        depths.append(depths[-1] + (n * slots if is_gap else -n))
    floors = np.minimum.accumulate(depths[:0:-1])[::-1].tolist()
    return (
        [run._replace(floor=floor) for run, floor in zip(runs, floors, strict=True)],
        n_new,
        -min(depths),
    )


def _estimate_min_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given size histograms of pending pieces and gaps.

    For each length, new sequences must cover the deficit in both capacity and slots for pieces at least that long.
    """
    sizes = np.arange(len(piece_counts))
    capacity = len(piece_counts) - 1
    capacity_deficit = np.cumsum(((piece_counts - gap_counts) * sizes)[::-1]).max()
    bounds = [0, -(-capacity_deficit // capacity)]
    for length in np.flatnonzero(piece_counts):
        slot_deficit = piece_counts[length:].sum() - gap_counts @ (sizes // length)
        bounds.append(-(-slot_deficit // (capacity // length)))
    return int(max(bounds))


def _match_pieces_to_gaps(sorted_df: DataFrame, runs: list[_Run]) -> DataFrame:
    """Return each piece with its gap's ``sequence_id``, or null if unmatched. A level has at most one row per run."""
    runs_df = broadcast(
        create_literal_frame(sorted_df.sparkSession, _RUN_COLUMNS, runs)
    )
    index_in_run = col("place") - col("first")
    max_level = col("depth") + (index_in_run + 1) * col("slots")
    min_level = greatest(max_level - col("slots"), "floor") + 1
    slot_levels = when(min_level <= max_level, sequence(min_level, max_level))
    levels = when(col("is_gap"), slot_levels).otherwise(
        array(col("depth") - index_in_run)
    )
    levels_df = sorted_df.join(runs_df, ["size", "is_gap", "part"]).withColumn(
        "level", explode(levels)
    )
    gap_id = lag(when(col("is_gap"), col("id"))).over(
        Window.partitionBy("level").orderBy("step")
    )
    return (
        levels_df.withColumn("sequence_id", gap_id)
        .filter(~col("is_gap"))
        .select("size", "rank", "id", "sequence_id")
    )


def _compute_remaining_gaps(gaps_df: DataFrame, assigned_df: DataFrame) -> DataFrame:
    deltas_df = gaps_df.select("id", "size").union(
        assigned_df.select("sequence_id", -col("size"))
    )
    remaining_df = (
        deltas_df.groupBy("id").agg(F.sum("size").alias("size")).filter(col("size") > 0)
    )
    return remaining_df.withColumns({"is_gap": lit(True), "rank": lit(0)})
