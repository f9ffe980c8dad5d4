"""Ranked search of documents by the words of many queries at once, without an index.

An Aho-Corasick automaton of all query terms, each between blanks so that it only meets
whole words, reads the texts themselves. A first pass counts the documents that hold each
term; a second scores every document for every query and keeps the best of each task.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pitwall.llm.texts import blocks, stored

#: Terms are runs of digits, letters, and all characters beyond ASCII; A-Z are lower-cased, all else becomes a blank.
_FOLD = bytes(ord(chr(i).lower()) if chr(i) in string.ascii_letters + string.digits else 32 for i in range(128)) + bytes(range(128, 256))
#: Queries and bytes of their text in one automaton at most; more queries go over the documents in several rounds.
ROUND_QUERIES, ROUND_BYTES = 500, 1 << 17
#: Characters read by the automaton at once, about, and numbers in a table of documents by terms.
_READ, _CELLS = 1 << 22, 1 << 22
#: The best of all tasks are first gathered in so many groups a query.
_GROUPS = 64


def _blanked(text: bytes | None) -> str:
    """The text's terms between blanks, each byte as one character."""
    return (text or b"").translate(_FOLD).decode("latin-1")


class Terms:
    """All terms of some queries. What tasks need to find and score them is built there."""

    def __init__(self, queries: list[bytes | None]):
        self.counts = [Counter(_blanked(query).split(" ")) for query in queries]
        self.terms = sorted(set().union(*self.counts) - {""})

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds each term between blanks. Neighbouring terms may share one."""
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found

    @cached_property
    def held(self) -> np.ndarray:
        """How often each query holds each term, terms by queries."""
        number, found = {term: i for i, term in enumerate(self.terms)}, np.zeros((len(self.terms), len(self.counts)))
        for query, counts in enumerate(self.counts):
            for term in counts.keys() - {""}:
                found[number[term], query] = counts[term]
        return found

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text; and text, term and count wherever a text holds a term, by text."""
        parts = [_blanked(text) for text in texts]
        ends = np.cumsum([len(part) + 1 for part in parts])
        joined = f" {' '.join(parts)} "
        blank = np.frombuffer(joined.encode("latin-1"), np.uint8) == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:])
        n_words = np.diff(np.searchsorted(starts, ends), prepend=0)
        hits, at = [np.zeros(0, np.int64)], 0
        while at < len(joined) - 1 and self.terms:
            end = joined.find(" ", at + _READ) + 1 or len(joined)
            found = np.fromiter(chain.from_iterable(self.automaton.iter(joined[at:end])), np.int64).reshape(-1, 2)
            hits.append(np.searchsorted(ends, found[:, 0] + at) * len(self.terms) + found[:, 1])
            at = end - 1  # the blank at the end may begin the next term
        pairs, counts = np.unique(np.concatenate(hits), return_counts=True)
        return n_words, *np.divmod(pairs, max(1, len(self.terms))), counts


def _count(terms: Terms, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each term; then the texts with a word, and all their words."""
    total = np.zeros(len(terms.terms) + 2, np.int64)
    for batch in batches:
        for block in blocks(batch["text"]):
            n_words, _, term, _ = terms.read(block.to_pylist())
            total += np.append(np.bincount(term, minlength=len(terms.terms)), [np.count_nonzero(n_words), n_words.sum()])
    yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "n": total})


@dataclass
class Ranking:
    """Scores of documents by the words they share with queries, rare ones first, long documents held back."""

    terms: Terms
    weights: np.ndarray  # of the terms
    documents: int
    words: int
    most: int  # documents kept for each query

    def scores(self, n_words: np.ndarray, doc: np.ndarray, term: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The score of each document for each query."""
        length = 25 + 75 * n_words * self.documents // max(1, self.words)
        parts = self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
        # Sums below 2 ** 53 are exact as floats, whose product is much faster.
        exact = float(self.terms.held.sum(axis=0).max(initial=0)) * float(self.weights.max(initial=0)) * 1e6 < 2**53
        table = np.zeros((len(n_words), len(self.terms.terms)), float if exact else np.int64)
        table[doc, term] = parts
        return (table @ self.terms.held.astype(table.dtype, copy=False)).astype(np.int64)

    def best(self, found: pa.Table) -> pa.Table:
        """The ``most`` first rows of each query."""
        found = found.sort_by([("query", "ascending"), ("score", "descending"), ("key", "ascending")])
        query = found["query"].to_numpy()
        return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < self.most))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of a task for each query."""
        kept, least = None, np.ones(len(self.terms.counts), np.int64)  # a query's scores below are of no use
        each = max(1, _CELLS // max(1, len(self.terms.terms)))
        for batch in batches:
            keys, at, found = batch["key"], 0, [kept] if kept else []
            for block in blocks(batch["text"]):
                n_words, doc, term, counts = self.terms.read(block.to_pylist())
                for first in range(0, len(block), each):
                    here = slice(*np.searchsorted(doc, [first, first + each]))
                    scores = self.scores(n_words[first : first + each], doc[here] - first, term[here], counts[here])
                    if len(scores) > self.most:
                        least = np.maximum(least, np.partition(scores, -self.most, axis=0)[-self.most])
                    row, query = np.nonzero(scores >= least)
                    columns = [pa.array(query, pa.int32()), pa.array(scores[row, query]), keys.take(pa.array(at + first + row))]
                    found.append(pa.table(columns, ["query", "score", "key"]))
                at += len(block)
            kept = self.best(pa.concat_tables(found)) if found else None
        yield from kept.to_batches() if kept else []


def _rounds(queries: DataFrame) -> Iterator[list[Row]]:
    """The queries in parts that one automaton can take."""
    part, size = [], 0
    for row in queries.toLocalIterator():
        if part and (len(part) == ROUND_QUERIES or size + len(row.text or b"") > ROUND_BYTES):
            yield part
            part, size = [], 0
        part.append(row)
        size += len(row.text or b"")
    yield part


def _search_round(docs: DataFrame, asked: list[Row], asked_type: StructType, most: int) -> DataFrame:
    terms = Terms([row.text for row in asked])
    counted = docs.select("text").mapInArrow(partial(_count, terms), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = dict(counted)
    *with_term, documents, words = (counts.get(place, 0) for place in range(len(terms.terms) + 2))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term], np.int64)
    ranking = Ranking(terms, weights, documents, words, most)
    found = docs.mapInArrow(ranking.search, f"query int, score long, key {docs.schema['key'].dataType.simpleString()}")
    for group in ([F.col("query"), F.pmod(F.xxhash64("key"), F.lit(_GROUPS))], [F.col("query")]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("key"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(number, row.item) for number, row in enumerate(asked)], asked_type)
    return found.join(names, "query").select("item", "rank", "key", "score")


def ranked_search(
    docs: DataFrame, queries: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``most`` documents that score highest for each query, above 0.

    Returns ``query_key``, ``rank`` from 1, ``key`` and ``score``, a whole number: a sum
    over the query's terms, repeats included, that grows with a term's count in the
    document and its rarity, and falls with the document's length. Equal scores rank by
    the smaller key, nulls last. Null texts have no terms, and a query without any gives
    no rows. Repeated documents are ranked each by themselves, repeated queries answered
    each. Queries may have any number and length; tasks and driver hold one round of them.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_key).alias("item"), F.col(query_text).cast("binary").alias("text"))
    asked_type = StructType([StructField("query", IntegerType()), asked.schema["item"]])
    found = [stored(_search_round(docs, part, asked_type, most)) for part in _rounds(asked)]
    return reduce(DataFrame.union, found).select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")
