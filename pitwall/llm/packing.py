"""Best-fit packing of items into sequences of a fixed capacity.

Every task packs its own items first and keeps the sequences that are nearly full. The
items of all others are merged and packed again, those of all tasks together. Best fit
treats items of one length alike, so counts by length settle that plan, and every item
finds its place by its number among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.texts import stored

#: A sequence is nearly full if no more than one in so many of its tokens is missing.
SPARE = 500


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Steps of best-fit packing, large items first, each where least room stays.

    A step fills sequences of the same room with items of one length. It holds the
    number of items placed before it, their length, how many of them a sequence
    gets, the first sequence, and the offset in each.
    """
    steps: list[tuple[int, int, int, int, int]] = []
    by_room: dict[int, list[tuple[int, int]]] = {}  # first sequence and number of sequences
    rooms, made, placed = 0, 0, 0  # bit r of rooms: a sequence with room r exists
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                first, number = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, first, number = capacity, made, -(-left // (capacity // length))
                made += number
            each = room // length
            now = min(left, number * each)
            steps.append((placed, length, each, first, capacity - room))
            left, placed = left - now, placed + now
            whole, part = divmod(now, each)
            begun = int(part > 0)
            for rest, start, n in ((room - each * length, first, whole), (room - part * length, first + whole, begun), (room, first + whole + begun, number - whole - begun)):
                if rest and n:
                    by_room.setdefault(rest, []).append((start, n))
                    rooms |= 1 << rest
    return np.array(steps, np.int64).reshape(-1, 5)


def lay_out(steps: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the items with these turns, longest items first, by the steps of ``best_fit``."""
    placed, size, each, first, offset = steps[np.searchsorted(steps[:, 0], turns, side="right") - 1].T
    sequence, before = np.divmod(turns - placed, each)
    return first + sequence, offset + before * size


def _pack_locally(length: Column, capacity: int) -> Column:
    """Pack each batch of a task's items by itself, and keep the sequences that are nearly full.

    Gives their items a ``sequence``, numbered within the task, and the ``offset`` there.
    Items left over get sequence -1 and their number among the task's leftovers of the
    same length.
    """
    full = capacity - capacity // SPARE

    @F.arrow_udf("sequence long, offset long")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        made, seen = 0, np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.to_numpy(zero_copy_only=False)
            order = np.argsort(-lengths, kind="stable")
            counts = {int(size): int(n) for size, n in zip(*np.unique(lengths, return_counts=True))}
            sequence, offset = (np.empty(len(lengths), np.int64) for _ in range(2))
            sequence[order], offset[order] = lay_out(best_fit(counts, capacity), np.arange(len(lengths)))
            filled = np.bincount(sequence, lengths)
            kept = filled >= full
            sequence = np.where(kept, made + np.cumsum(kept) - 1, -1)[sequence]
            made += np.count_nonzero(kept)
            left = order[sequence[order] < 0]
            ranked = -lengths[left]
            offset[left] = np.arange(len(left)) - np.searchsorted(ranked, ranked) + seen[lengths[left]]
            seen += np.bincount(lengths[left], minlength=capacity + 1)
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence", "offset"])

    return apply.asNondeterministic()(length)


def _place(length: Column, number: Column, counts: dict[int, int], capacity: int) -> Column:
    """Sequence and offset of the item with this number among all items of its length."""
    steps = best_fit(counts, capacity)
    longer = np.zeros(capacity + 1, np.int64)  # items placed before those of each length
    longer[:-1] = np.cumsum([counts.get(size, 0) for size in range(capacity, 0, -1)])[::-1]

    @F.arrow_udf("sequence_id long, offset long")
    def apply(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        turns = longer[lengths.to_numpy(zero_copy_only=False)] + numbers.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(column) for column in lay_out(steps, turns)], ["sequence_id", "offset"])

    return apply(length, number)


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Place every item in a sequence; adds ``sequence_id`` and ``offset`` to its row.

    Items of one sequence lie there without gaps from offset 0. ``length`` must be
    1 to ``capacity``; a null or other length raises an error. Repeated rows are
    items of their own; no items give no rows. Columns named ``sequence_id`` or
    ``offset`` in the items are replaced.
    """
    shown = F.coalesce(F.col(length).cast("string"), F.lit("null"))
    checked = F.when(F.col(length).between(1, capacity), F.col(length).cast("long"))
    checked = F.coalesce(checked, F.raise_error(F.concat(F.lit("length out of range: "), shown)).cast("long"))
    rows = items.drop("sequence_id", "offset").withColumn(length, checked)
    # First round: each task by itself. Its number keeps its sequences apart from others'; what
    # is left over has a number below 0, by which the task is found again.
    task, local = F.spark_partition_id().cast("long"), F.col("offset.sequence")
    rows = rows.withColumn("offset", _pack_locally(F.col(length), capacity)).withColumn("sequence_id", F.when(local < 0, -1 - task).otherwise(F.shiftleft(task, 32) + local))
    rows = stored(rows.withColumn("offset", F.col("offset.offset")))
    names = [name for name in rows.columns if name not in ("sequence_id", "offset")]
    done, left = rows.filter("sequence_id >= 0"), rows.filter("sequence_id < 0")

    # Second round: the leftovers of all tasks. Their counts by length are all that it takes.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = left.groupBy(F.col(length).alias("length"), F.col("sequence_id").alias("task")).agg(F.count("*").alias("n"))
    # Stored: its size then tells whether the join needs a shuffle of the items.
    tasks = stored(tasks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = {row["length"]: row["n"] for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _place(left[length], left["offset"] + tasks["before"], counts, capacity)
    found = left.join(tasks, (left[length] == tasks["length"]) & (left["sequence_id"] == tasks["task"]))
    found = found.select(*[left[name] for name in names], (-1 - place["sequence_id"]).alias("sequence_id"), place["offset"].alias("offset"))
    return done.select(*names, "sequence_id", "offset").union(found)
