"""Language of texts, span by span.

A word's script narrows the languages it can belong to, and its letter trigrams
score each of them. Viterbi over a text's words, with a penalty for every switch,
then labels the spans of a text that mixes languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import blocks, per_text

#: First code points of the ranges that tell scripts apart; each reaches to the next.
SCRIPT_STARTS = {
    "latin": 0x0041, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600, "indic": 0x0900,
    "thai": 0x0E00, "other": 0x0E80, "georgian": 0x10A0, "hangul_jamo": 0x1100, "other_2": 0x1200, "latin_2": 0x1E00, "greek_2": 0x1F00,
    "other_3": 0x2000, "kana": 0x3040, "other_4": 0x3100, "han": 0x3400, "other_5": 0xA000, "hangul": 0xAC00, "other_6": 0xD800,
}
_STARTS = np.array(list(SCRIPT_STARTS.values()))
_SCRIPTS = [name.split("_")[0] for name in SCRIPT_STARTS]
_SCRIPT = np.array([_SCRIPTS.index(name) for name in _SCRIPTS], np.int8)
#: Numbers that letter trigrams are hashed to.
BUCKETS = 1 << 14
#: Words of the stretches that are labelled side by side.
STRETCH = 256
#: Scores of words in languages that are held at once, about.
CELLS = 1 << 22


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    every = (chr(point) for point in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in every], np.uint32)


@dataclass
class Words:
    """The words of a block of texts: where they lie and the trigram at each of their letters."""

    text: np.ndarray  # the text of each word
    start: np.ndarray  # within the text, in code points
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray  # the place of each word's first letter among the trigrams
    trigrams: np.ndarray


def split_words(texts: list[str | None]) -> Words:
    """Runs of letters in each text, with the trigrams of their lower-cased letters and edges."""
    lengths = np.array([len(text or "") + 1 for text in texts], np.int64)
    joined = "".join(f"{text or ''} " for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint32)
    inside = lower[1:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    begin, end = edges[::2], edges[1::2]
    hashed = (lower[:-2] * np.uint32(0x9E3779B1)) ^ (lower[1:-1] * np.uint32(0x85EBCA6B)) ^ (lower[2:] * np.uint32(0xC2B2AE35))
    hashed = (hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS)
    starts = np.cumsum(lengths) - lengths
    text = np.searchsorted(starts, begin, side="right") - 1
    script = _SCRIPT[np.searchsorted(_STARTS, points[begin], side="right") - 1]
    first = np.cumsum(end - begin) - (end - begin)
    return Words(text, begin - starts[text], end - starts[text], script, first, hashed[inside])


@dataclass
class Languages:
    """What was learned: log chance of each trigram by language, and the scripts that a language is written in."""

    names: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray
    switch: float

    def word_scores(self, words: Words, first: int, last: int) -> np.ndarray:
        """Score of some words in each language; out of reach where the language doesn't use its script."""
        at, script = words.first[first:last], words.script[first:last]
        end = words.first[last] if last < len(words.first) else len(words.trigrams)
        scores = np.add.reduceat(self.trigrams[words.trigrams[at[0] : end]], at - at[0], axis=0)
        known = self.scripts[script]
        return np.where(known | ~known.any(axis=1, keepdims=True), scores, np.float32(-1e4))

    def label(self, words: Words, texts: int) -> np.ndarray:
        """The language of every word, by the best path through each text.

        A path stays in its language or comes from the best one, so a word needs one bit
        for each language and that best one. Texts are cut into stretches of STRETCH words,
        which are read side by side from a guessed start, and read again where the stretch
        before turns out to end otherwise. What a guess changes is soon forgotten, so few are.
        """
        sizes, languages = np.bincount(words.text, minlength=texts), len(self.names)
        parts = -(-sizes // STRETCH)
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(np.cumsum(sizes) - sizes, parts) + turn * STRETCH
        length, follows = np.minimum(np.repeat(sizes, parts) - turn * STRETCH, STRETCH), turn > 0

        def places(run: np.ndarray) -> list[np.ndarray]:
            """The first word of each stretch, longest stretches first, then the second, and so on."""
            going = np.searchsorted(-length[run], -np.arange(1, length[run].max() + 1), side="right")
            return [start[run[:left]] + at for at, left in enumerate(going)]

        begin, end = np.zeros((2, len(start), languages), np.float32)
        stays, top = np.zeros((len(words.text), -(-languages // 8)), np.uint8), np.zeros(len(words.text), np.int32)
        for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(start // (CELLS // languages + 1))) + 1) if len(start) else []:
            offset, run = start[part[0]], part
            scores = self.word_scores(words, offset, start[part[-1]] + length[part[-1]])
            begin[part[0]] = end[part[0] - 1] if follows[part[0]] else 0
            while len(run):
                run = run[np.argsort(-length[run], kind="stable")]
                best = begin[run]
                for here in places(run):
                    now = best[: len(here)]
                    stays[here], top[here] = np.packbits(now >= -self.switch, axis=1), now.argmax(axis=1)
                    now = np.maximum(now, -self.switch) + scores[here - offset]
                    best[: len(here)] = now - now.max(axis=1, keepdims=True)
                end[run] = best
                run = run[run < part[-1]] + 1
                run = run[follows[run]]
                run = run[(begin[run] != end[run - 1]).any(axis=1)]
                begin[run] = end[run - 1]

        labels, last, run = np.zeros(len(words.text), np.int64), end.argmax(axis=1) if len(end) else end, np.arange(len(start))
        while len(run):
            run = run[np.argsort(-length[run], kind="stable")]
            now = last[run]
            for here in reversed(places(run)):
                left = now[: len(here)]
                labels[here] = left
                stayed = stays[here, left >> 3] >> (7 - (left & 7)) & 1
                now[: len(here)] = np.where(stayed, left, top[here])
            wrong = follows[run] & (last[run - 1] != now)
            run, now = run[wrong] - 1, now[wrong]
            last[run] = now
        return labels


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each trigram, and below zero each script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            chosen = batch.filter(pa.compute.equal(batch["language"], language))
            total = totals.setdefault(language, np.zeros(len(_SCRIPTS) + BUCKETS, np.int64))
            for block in blocks(chosen["text"]):
                words = split_words(block.to_pylist())
                total[: len(_SCRIPTS)] += np.bincount(words.script, minlength=len(_SCRIPTS))
                total[len(_SCRIPTS) :] += np.bincount(words.trigrams, minlength=BUCKETS)
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"language": [language] * len(at), "bucket": at - len(_SCRIPTS), "n": total[at]})


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", switch: float = 12.0) -> Languages:
    """Learn from all documents with a text and a language.

    Tasks count trigrams and scripts; only the sums reach the driver, at most
    BUCKETS of them a language. A language uses the scripts of at least a
    hundredth of its words. ``switch`` is the log-chance penalty for each change of
    language. Without any document in a known language, every text is ``und``.
    """
    known = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    counted = known.mapInArrow(_counts, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counted["language"].to_pylist()))
    numbers = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(_SCRIPTS) + BUCKETS, len(names)))
    table[counted["bucket"].to_numpy() + len(_SCRIPTS), [numbers[name] for name in counted["language"].to_pylist()]] = counted["n"].to_numpy()
    scripts, trigrams = table[: len(_SCRIPTS)], table[len(_SCRIPTS) :] + 0.5
    return Languages(names, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0), switch)


_FOUND = "struct<language:string,share:double,spans:array<struct<language:string,start:int,end:int>>>"


def _identify(languages: Languages, texts: list[str | None]) -> pa.Array:
    words = split_words(texts if languages.names else [None] * len(texts))
    labels = languages.label(words, len(texts)) if languages.names else np.zeros(0, np.int64)
    shape = (len(texts), max(1, len(languages.names)))
    votes = np.bincount(words.text * shape[1] + labels, words.end - words.start, shape[0] * shape[1]).reshape(shape)
    total, main = votes.sum(axis=1), votes.argmax(axis=1)
    changes = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    last = np.append(changes, len(labels))[1:] - 1
    names = np.array([*languages.names, "und"], object)
    span = pa.StructArray.from_arrays(
        [pa.array(names[labels[changes]], pa.string()), pa.array(words.start[changes], pa.int32()), pa.array(words.end[last], pa.int32())], ["language", "start", "end"])
    offsets = np.searchsorted(words.text[changes], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.where(total > 0, names[main], "und"), pa.string()), pa.array(votes.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(offsets), span)],
        ["language", "share", "spans"])


def identify_language(text: Column | str, languages: Languages) -> Column:
    """The main ``language`` of each whole text, the ``share`` of its letters in it, and the ``spans`` of all its languages.

    A null text, or one without a letter, is ``und`` with share 0 and no spans.
    """
    return per_text(partial(_identify, languages), _FOUND)(text)
