"""Importance resampling towards a target text collection.

Runs of one to three words are hashed to buckets. How much likelier each bucket is in
the target than in the documents weighs a document, and seeded noise turns the highest
scores into a random draw by weight.

Features are hashed in bulk: distinct ones of equal length form a matrix of bytes, whose
CRC-32s are brought forward one column at a time, and go back to where they occurred.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ranges import ordered
from pitwall.llm.texts import blocks, per_text

BUCKETS = 10_000
#: Words of the longest features.
RUN = 3
#: Lower-cases A-Z and blanks all other ASCII but digits and letters; bytes of other characters stay.
_FOLD = bytes(ord(chr(i).lower()) if i > 127 or chr(i) in string.ascii_letters + string.digits else 32 for i in range(128)) + bytes(range(128, 256))


def _crc_steps() -> np.ndarray:
    """What each low byte of a CRC-32 adds to the rest of it."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


_STEPS = _crc_steps()
#: Longer features get their CRC one by one: a column of theirs holds too few bytes.
_LONGEST_COLUMNS = 1000


def crc32_of_rows(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in rows.T:
        crc = _STEPS[(crc ^ column) & 255] ^ crc >> 8
    return ~crc


def _crc32_of_slices(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``data``."""
    found = np.zeros(len(start), np.uint32)
    size = np.minimum(length, _LONGEST_COLUMNS + 1).astype(np.uint16)
    order = np.argsort(size, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
        if size[same[0]] > _LONGEST_COLUMNS:
            found[same] = [crc32(data[at : at + n]) for at, n in zip(start[same], length[same])]
        else:
            found[same] = crc32_of_rows(data[start[same][:, None] + np.arange(size[same[0]])])
    return found


def distinct(values: list | np.ndarray, of_type: pa.DataType) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value, equal for equal ones; and where each number first occurs."""
    number = pa.array(values, of_type).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return number, np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))


@dataclass
class Features:
    """The features of a block of texts: the bucket of each, by number of words and first word."""

    buckets: list[np.ndarray]  # for 1, 2, ... words; -1 where the text ends before
    words: np.ndarray  # words before each text, and in all

    def totals(self, values: np.ndarray) -> np.ndarray:
        """The sum of the buckets' ``values`` over the features of each text."""
        values, total = np.append(values, 0), np.zeros(len(self.words) - 1, np.int64)  # -1 finds the 0
        for of_run in self.buckets:
            total += np.diff(np.append(0, np.cumsum(values[of_run]))[self.words])
        return total


def features(texts: list[bytes | None], buckets: int) -> Features:
    """Hash all runs of 1 to ``RUN`` words of each text; words are joined by one space."""
    split = [(text or b"").translate(_FOLD).split() for text in texts]
    before = np.cumsum([0, *map(len, split)])
    flat = list(chain.from_iterable(split))
    data = np.frombuffer(b" ".join(flat), np.uint8)
    length = np.fromiter(map(len, flat), np.int64, len(flat))
    start = np.cumsum(length + 1) - length - 1
    end, last = start + length, np.repeat(before[1:], np.diff(before))  # of each word; of its text
    word, _ = distinct(flat, pa.binary())
    found, run = [], np.zeros(len(word), np.int64)
    for more in range(RUN):
        first = np.flatnonzero(np.arange(len(word)) + more < last)
        run_of, at = distinct(run[first] * len(word) + word[first + more], pa.int64())  # the words before, and the next
        crc = _crc32_of_slices(data, start[first[at]], end[first[at] + more] - start[first[at]])
        of_run = np.full(len(word), -1, np.int64)
        of_run[first] = (crc % np.uint32(buckets))[run_of]
        found.append(of_run)
        run[first] = run_of
    return Features(found, before)


def _count(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets + 1, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            for of_run in features(block.to_pylist(), buckets).buckets:
                total += np.bincount(of_run + 1, minlength=buckets + 1)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total[1:]})


def feature_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts fall into each bucket. Tasks send one row a bucket."""
    counted = texts.select(F.col(text).cast("binary")).mapInArrow(partial(_count, buckets), "bucket long, n long")
    found = dict(counted.groupBy("bucket").agg(F.sum("n")).collect())
    return [found.get(bucket, 0) for bucket in range(buckets)]


def gains(documents: list[int], target: list[int]) -> np.ndarray:
    """For each bucket, 1000 times the log of its share in the target over its share in the documents, rounded down."""
    n, of_documents, of_target = len(documents), sum(documents), sum(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (of_documents + n) / ((s + 1) * (of_target + n)))) for s, t in zip(documents, target)], np.int64)


def _weigh(gain: np.ndarray, texts: list[bytes | None]) -> pa.Array:
    found = features(texts, len(gain))
    columns = [np.diff(found.words), found.totals(np.ones(len(gain), np.int64)), found.totals(gain)]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["n_words", "n_features", "weight"])


def noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that only depends on the key and the seed, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to the target texts, and draw ``percent`` of those with ``min_words``.

    Returns each row's ``key``, ``n_features``, ``weight``, ``score`` and its ``rank`` in
    the draw, from 1, null if it wasn't drawn. Equal scores rank by the smaller key. Null
    and empty texts have no features and weight 0. Repeated rows are drawn each by
    themselves. A row with a null key has no score and is never drawn, nor counted.
    Without a target text, buckets that are rare in the documents gain most.
    """
    gain = gains(feature_counts(docs, text), feature_counts(target, target_text))
    weighed = docs.select(F.col(key).alias("key"), per_text(partial(_weigh, gain), "n_words long, n_features long, weight long")(F.col(text).cast("binary")).alias("found"))
    scored = weighed.select("key", "found.*", (F.col("found.weight") + noise(F.col("key"), seed)).alias("score"))
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    order = ordered(scored, [-F.col("score"), F.col("key")], eligible.cast("long"))
    drawn = (F.col("weight") > 0) & (F.col("before") < order.total * percent // 100)
    return order.rows.select(F.col("row.key").alias(key), "row.n_features", "row.weight", "row.score", F.when(drawn, F.col("before") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; takes the settings of ``importance_draw``.

    Each row with a drawn key is kept.
    """
    drawn = importance_draw(docs, target, key=key, **settings).filter("rank is not null").select(key)
    return docs.join(drawn, key, "left_semi").select(docs.columns)
