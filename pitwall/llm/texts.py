"""Helpers shared by the text operators: byte-balanced blocks, working tables, spans."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts handed to a kernel at once hold about this many bytes.
BLOCK_BYTES = 4 << 20


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into slices of about ``size`` bytes; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    slot = (np.cumsum(lengths) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def per_text(kernel: Callable[[list], pa.Array], returns: str) -> Callable[[Column | str], Column]:
    """Column function applying ``kernel`` (list of texts -> Arrow array) block by block.

    It counts as non-deterministic so that a filter on its result does not run it twice.
    """

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                yield kernel(block.to_pylist())

    return apply.asNondeterministic()


def working_folder(spark: SparkSession) -> str:
    """A new folder that every executor can reach, for tables an operator reads more than once.

    It lies in the session's checkpoint folder, or in the warehouse where none is set.
    """
    shared = (
        spark.sparkContext.getConf().get("spark.checkpoint.dir")
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_working"
    )
    return f"{shared.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a working folder and read it back, so that lost executors cost no recomputation."""
    path = working_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: Column, of: int) -> Column:
    """Stable fold 0..of-1 of a key: the CRC-32 of its text form, modulo ``of``."""
    return F.crc32(column.cast("string").cast("binary")) % of


def labelled(docs: DataFrame, labels: DataFrame, max_rows: int, key: str, label: str, value: Column) -> pa.Table:
    """``label`` and ``value`` of labelled documents, to fit a classifier to on the driver.

    Of more than ``max_rows`` labels, those first by their key's hash are taken. A key with
    several texts counts with the least value, so that the same rows are found however the
    tables are stored or repeated. Null keys and labels are ignored.
    """
    chosen = labels.select(key, F.col(label).alias("label")).dropna().orderBy(F.xxhash64(key), "label").limit(max_rows).distinct()
    found = docs.join(F.broadcast(chosen), key).select(key, "label", value.alias("value"))  # at most max_rows keys and labels
    return found.groupBy(key, "label").agg(F.min("value").alias("value")).orderBy(F.xxhash64(key), key, "label").toArrow()


#: Spans of one text: what was found, where (code points, end exclusive), and whether a fixed pattern found it.
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def spans_array(found: list[list[tuple[str, int, int, bool]]]) -> pa.Array:
    """Arrow array of type ``SPANS`` from one list of spans per text."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    names = ("kind", "start", "end", "by_pattern")
    return pa.array([[dict(zip(names, span)) for span in spans] for spans in found], pa.list_(kind))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def uncovered(spans: list[tuple], covered: list[tuple]) -> list[tuple]:
    """Those (kind, start, end, ...) spans of the first list that overlap none of the second."""
    covered = sorted(covered, key=lambda span: span[1])
    starts, reach = [span[1] for span in covered], [0, *accumulate((span[2] for span in covered), max)]
    return [span for span in spans if reach[bisect_left(starts, span[2])] <= span[1]]
