"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint. Two fingerprints link when few bits differ,
and linked documents form a component. The search embeds a fingerprint as the bit
counts of its 32 two-bit segments: the Manhattan distance of two embeddings never
exceeds the number of differing bits, so it bounds the search from below. A grid
over groups of segments brings close embeddings together. Within a cell only pairs
with a small enough Manhattan distance are compared exactly. Large cells are dealt
out as pairs of blocks, so that no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.texts import per_text, stored

#: For each byte value, its bits from the lowest up.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256
#: Groups of segments that form the grid's axes, beyond the allowed distance.
SPARE_AXES = 3
#: Cells up to this size are compared together, larger ones each by itself.
SMALL_CELL = 32
#: Cells beyond this size are split into blocks of about half of it.
SPLIT_CELL = 50_000
_LOW_BITS = 0x5555555555555555


def _fingerprint(text: bytes | None, words: int, seed: int) -> int:
    found = (text or b"").lower().split()  # bytes: lower-cases A-Z only and splits at ASCII white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    by_value = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (by_value @ _BITS).ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _fingerprints(words: int, seed: int, texts: list[bytes | None]) -> pa.Array:
    return pa.array([_fingerprint(text, words, seed) for text in texts], pa.int64())


def simhash(text: Column | str, words: int = 4, seed: int = 42) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count
    each time. A text of fewer words is one shingle; null or no words give 0.
    """
    text = F.col(text) if isinstance(text, str) else text
    return per_text(partial(_fingerprints, words, seed), "long")(text.cast("binary"))


def grid_masks(distance: int) -> list[int]:
    """Segment masks such that two embeddings at most ``distance`` apart agree under one of them.

    The segments fall into ``distance + SPARE_AXES`` axes. A distance of d touches
    d axes at most, so SPARE_AXES of them are equal.
    """
    segments = np.array_split(np.arange(32), distance + SPARE_AXES)
    axes = [sum(3 << (2 * int(s)) for s in axis) for axis in segments]
    masks = [sum(chosen) for chosen in combinations(axes, SPARE_AXES)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _counted(points: np.ndarray) -> np.ndarray:
    """The bit counts of all segments, 0, 1 or 2 each, written as so many ones.

    The Manhattan distance of two points is then the number of differing bits.
    """
    points = points.view(np.uint64)
    next_bit, low = points >> np.uint64(1), np.uint64(_LOW_BITS)
    return (points | next_bit) & low | (points & next_bit & low) << np.uint64(1)


def _close(points: np.ndarray, counts: np.ndarray, one: np.ndarray | int, other: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs of row numbers are close: first by Manhattan distance, the rest bit by bit."""
    near = np.bitwise_count(counts[one] ^ counts[other]) <= distance
    near[near] = np.bitwise_count((points[one if np.isscalar(one) else one[near]] ^ points[other[near]]).view(np.uint64)) <= distance
    return near


def _close_in_small_cells(cell: np.ndarray, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of close pairs within sorted cells of at most SMALL_CELL rows."""
    left, right, at, counts = [], [], np.arange(len(cell)), _counted(points)
    for step in range(1, SMALL_CELL):
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[_close(points, counts, at, at + step, distance)]
        left.append(near)
        right.append(near + step)
    return (np.concatenate(left), np.concatenate(right)) if left else (at[:0], at[:0])


def _links_of_large_cell(points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of links that span each cluster of one cell.

    A search from each point only meets points that no cluster has yet, so a dense
    cluster costs few comparisons and gives one link fewer than it has points.
    """
    left, right, rest, counts = [], [], np.arange(len(points)), _counted(points)
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            point = queue.pop()
            near = _close(points, counts, point, rest, distance)
            found = rest[near]
            if len(found):
                queue.extend(found)
                left.append(np.full(len(found), point))
                right.append(found)
                rest = rest[~near]
    none = np.zeros(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each linked number to the least of its cluster."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(names))
    while True:
        before = least.copy()
        low = np.minimum(least[left], least[right])
        for side in (left, right):
            np.minimum.at(least, least[side], low)
            np.minimum.at(least, side, low)
        least = least[least]
        if np.array_equal(before, least):
            break
    moved = least != np.arange(len(names))
    return names[moved], names[least[moved]]


def _links(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each cell; the rows come sorted by cell."""
    held = np.zeros((2, 0), np.int64)

    def close(cell: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(cell)])
        small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_CELL), sizes))
        left, right = _close_in_small_cells(cell[small], points[small], distance)
        pairs = [(small[left], small[right])]
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            left, right = _links_of_large_cell(points[start : start + size], distance)
            pairs.append((left + start, right + start))
        a, b = (points[np.concatenate(side)] for side in zip(*pairs))
        return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in _stars(a, b)], ["a", "b"])

    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy() for column in batch.columns])], axis=1)
        if held.shape[1] > 500_000 and held[0, 0] != held[0, -1]:
            whole = np.searchsorted(held[0], held[0, -1])  # the last cell may go on in the next batch
            yield close(*held[:, :whole])
            held = held[:, whole:]
    yield close(*held)


def _split_large(cells: DataFrame) -> DataFrame:
    """Deal the fingerprints of large cells out to cells that each hold two blocks of them.

    Every two fingerprints of a cell still meet: those of one block in all its pairs.
    """
    # Stored, so that Spark knows how few they are.
    large = stored(cells.groupBy("cell").count().filter(F.col("count") > SPLIT_CELL))
    blocks = F.ceil(2 * F.col("count") / SPLIT_CELL)
    block = F.pmod(F.xxhash64("fingerprint", F.lit(1)), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64("cell", F.least(block, other), F.greatest(block, other)))
    dealt = F.explode(F.when(F.col("count").isNull(), F.array("cell")).otherwise(pairs)).alias("cell")
    return cells.join(large, "cell", "left").select(dealt, "fingerprint")


def near_duplicate_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect every two numbers ``fingerprint`` that differ in ``distance`` bits or fewer.

    Expects each number once. Linked ones are connected, directly or by way of others;
    the pairs of a group are not all listed.
    """
    point = F.col("fingerprint")
    next_bit = F.shiftrightunsigned(point, 1)
    one, two = point.bitwiseXOR(next_bit).bitwiseAND(_LOW_BITS), point.bitwiseAND(next_bit).bitwiseAND(_LOW_BITS)
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    mask = F.explode(F.array(*[F.lit(mask).cast("long") for mask in grid_masks(distance)])).alias("mask")
    cells = fingerprints.select("fingerprint", counts.alias("counts"), mask)
    cells = _split_large(cells.select(F.xxhash64("mask", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"), "fingerprint"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(partial(_links, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's SimHash ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Fingerprints link at ``distance`` differing bits or fewer; a component is named
    by its smallest key, a number or text. Null texts and texts without a word share
    fingerprint 0. Rows repeat as they are given; a row with a null key takes part by
    its fingerprint, and its component is null if no other key is in it.
    """
    prints = stored(docs.select(F.col(key).alias("doc"), simhash(text, words, seed).alias("fingerprint")))
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("doc")))
    # What follows is stored where many rows may share a value: Spark then splits those rows.
    components = stored(connected_components(near_duplicate_links(groups.select("fingerprint"), distance)))
    joined = groups.join(components, groups.fingerprint == components.node, "left")
    joined = joined.select("fingerprint", "doc", F.coalesce("component", "fingerprint").alias("component"))
    least = stored(joined.groupBy("component").agg(F.min("doc").alias("component_id")))
    named = stored(joined.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint", "left").select(F.col("doc").alias(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those of a near-duplicate group but its first, by the smallest key.

    Keeps all columns. Rows with a null key stay, as does each repeat of a kept row.
    """
    found = near_duplicates(docs, words, distance, seed, key, text)
    # Stored, so that their size is known: the texts need no shuffle if few keys go.
    extra = stored(found.filter(F.col(key) != F.col("component_id")).select(key).distinct())
    return docs.join(extra, key, "left_anti").select(docs.columns)
