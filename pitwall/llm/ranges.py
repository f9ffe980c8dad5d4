"""Running totals over a whole table in sorted order, without sorting it in one task.

Samples of the rows, likelier the larger a row is, tell where to cut the order into
ranges of even load. Ranges that turn out overfull are cut again. Each range is then
summed by itself and starts from the exact totals of all ranges before it. All steps
are column expressions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.texts import stored

#: Ranges at least, rows that more ranges are made for, and samples drawn for each range.
RANGES, RANGE_ROWS, SAMPLES = 1024, 8_000_000, 16


@dataclass
class Ordered:
    """A table's rows with what comes before them in the order, and the table's totals.

    ``rows`` has the columns ``row`` (a struct of all given columns), ``weight``,
    ``number`` (rows before), ``before`` (their weight) and ``range``.
    """

    rows: DataFrame
    total: int
    starts: list[tuple[int, int]]  # rows and weight before each range

    def range_at(self, weight: int) -> int:
        """The range in which the running weight reaches ``weight``."""
        return max(0, bisect_left(self.starts, weight, key=lambda start: start[1]) - 1)


def constants(values: list, of_type: str) -> Column:
    """An array of numbers, or of values written as JSON, as one constant."""
    return F.from_json(F.lit(f"[{','.join(map(str, values))}]"), f"array<{of_type}>")


def position(value: Column, bounds: Column, most: int) -> Column:
    """How many of the ``most`` ascending ``bounds``, an array, are at most ``value``, by binary search."""
    steps = [1 << bit for bit in reversed(range(most.bit_length()))]
    return F.aggregate(constants(steps, "int"), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= value, at + step).otherwise(at))


def _uniform(seed: int) -> Column:
    """A number from 0 to 1 for each row, the same whenever the row is read again."""
    return F.shiftrightunsigned(F.xxhash64("place", F.lit(seed)), 11) / float(1 << 53)


def ordered(rows: DataFrame, by: list[Column], weight: Column, ranges: int = RANGES, samples: int = SAMPLES) -> Ordered:
    """Number the rows in the order of ``by``, and sum their ``weight`` (0 or more) up to each.

    Nulls come first; rows that are equal in ``by`` come in any order, each with a
    number of its own, and may lie in several ranges. The driver holds the sampled
    places, ``samples`` of them a range on average, and two totals of each range.
    """
    place = F.struct(*[column.alias(f"by{i}") for i, column in enumerate(by)], F.monotonically_increasing_id().alias("id"))
    table = stored(rows.select(F.struct("*").alias("row"), place.alias("place"), weight.cast("long").alias("weight")))
    count, total = table.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    share = 1 / max(ranges, -(-count // RANGE_ROWS))
    load = (F.col("weight") / max(total, 1) + F.lit(1 / max(count, 1))) / 2  # of all rows: 1

    places, at, overfull, seed = [], F.lit(0), None, 0
    while overfull is None or overfull:
        drawn = table.filter(_uniform(seed) < load * samples / share)
        drawn = drawn.filter(at.isin(overfull)) if overfull else drawn
        # A drawn row stands for its own load or, if that is small, for rows of so much load.
        stands_for = F.greatest(load, F.lit(share / samples)).alias("load")
        cuts, filled, last = defaultdict(list), 0.0, None
        for row in drawn.orderBy("place").select(F.to_json("place").alias("json"), stands_for, at.alias("range")).collect():
            if row.range != last:
                filled, last = 0.0, row.range
            elif filled >= share:
                cuts[last].append(row.json)
                filled = 0.0
            filled += row.load
        places = [place for i, old in enumerate([*places, None]) for place in (*cuts[i], old) if place]
        at, seed = position(F.col("place"), constants(places, table.schema["place"].dataType.simpleString()), len(places)), seed + 1
        sums = table.groupBy(at.alias("range")).agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(load).alias("load"), F.max(load).alias("most")).collect()
        overfull = [row.range for row in sums if row.load - row.most > 2 * share]

    of_range = {row.range: row for row in sums}
    sizes = [(of_range[i].n, of_range[i].weight) if i in of_range else (0, 0) for i in range(len(places) + 1)]
    starts = list(accumulate(sizes[:-1], lambda a, b: (a[0] + b[0], a[1] + b[1]), initial=(0, 0)))
    earlier = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    first, base = (F.get(constants([start[i] for start in starts], "long"), F.col("range")) for i in (0, 1))
    numbered = table.withColumn("range", at).select(
        "row", "weight", "range", (first + F.count("*").over(earlier)).alias("number"), (base + F.coalesce(F.sum("weight").over(earlier), F.lit(0))).alias("before"))
    return Ordered(numbered, total, starts)
