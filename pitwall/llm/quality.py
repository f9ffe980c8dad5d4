"""Quality rules and a learned verdict over document statistics.

Fixed rules reject texts that are too short or repeat themselves. Gradient-boosted
trees, fitted to labelled documents, decide on the rest. The trees may only lower
a document's score as it gets more repetitive or fuller of symbols.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.boosting import Trees, fit_trees
from pitwall.llm.texts import labelled, per_text

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_SPACE = " \t\n\r\x0b\x0c"
_WORD = re.compile(f"[^{_SPACE}]+")
#: Counts of a text that the fixed rules use.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, with the direction in which the score may move as it grows (0: either).
FEATURES = {
    "log_words": 0, "mean_word": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "upper_case": 0, "digits": 0, "marks": 0, "words_per_line": 0,
}
MIN_WORDS, MAX_REPEATED = 50, 0.5


def _repeated_words(words: list[str]) -> int:
    """Words in three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    number: dict[str, int] = {}
    ids = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    triples = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True)[1]
    repeated = np.bincount(triples)[triples] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= repeated
    return int(covered.sum())


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and features of one text; a null has none of anything."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    chars = sum(map(len, words))
    symbols = len(_SYMBOLS.findall(text))
    duplicates, repeated = len(lines) - len(set(lines)), _repeated_words(words)
    n, letters = max(len(words), 1), max(chars, 1)
    upper, digits = sum(map(str.isupper, words)), len(re.findall("[0-9]", text))
    marks = text.count("!") + text.count("?") + text.count("|")
    features = [
        np.log1p(len(words)), chars / n, symbols / n, duplicates / max(len(lines), 1), repeated / n,
        len(set(words)) / n, upper / n, digits / letters, marks / n, len(words) / max(len(lines), 1),
    ]
    return [len(words), chars, symbols, duplicates, repeated], features


def _verdicts(trees: Trees | None, texts: list[str | None]) -> pa.Array:
    found = [statistics(text) for text in texts]
    counts = np.array([counts for counts, _ in found], np.int64).reshape(-1, len(COUNTS))
    features = np.array([features for _, features in found]).reshape(-1, len(FEATURES))
    columns = [pa.array(column) for column in counts.T]
    if trees is None:
        columns.append(pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), len(FEATURES)).cast(pa.list_(pa.float64())))
        return pa.StructArray.from_arrays(columns, [*COUNTS, "features"])
    return pa.StructArray.from_arrays([*columns, pa.array(trees.score(features))], [*COUNTS, "score"])


_COUNTS_TYPE = ",".join(f"{name}:long" for name in COUNTS)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, key: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Fit the trees to labelled documents (1: keep, 0: reject).

    Of more than ``max_rows`` labelled keys, those first by their hash are used;
    the fit runs on the driver. Null keys and labels are ignored. Without any
    labelled document every text scores 1.
    """
    measured = per_text(partial(_verdicts, None), f"struct<{_COUNTS_TYPE},features:array<double>>")
    found = labelled(docs.select(key, text), labels, max_rows, key, label, measured(text)["features"])
    features = np.array(found["value"].to_pylist()).reshape(-1, len(FEATURES))
    return fit_trees(features, found["label"].to_numpy().astype(float), list(FEATURES.values()))


def quality(text: Column | str, trees: Trees) -> Column:
    """The counts of each whole text (``COUNTS``) and its ``score`` by the trees, 0 to 1, as a struct."""
    return per_text(partial(_verdicts, trees), f"struct<{_COUNTS_TYPE},score:double>")(text)


def breaks_rules(found: Column) -> Column:
    """Whether a text is too short or repeats itself, from its counts."""
    return (found["n_words"] < MIN_WORDS) | (found["n_repeat_words"] > MAX_REPEATED * found["n_words"])


def passes(found: Column, least_score: float = 0.5) -> Column:
    """Whether a text breaks no rule and scores ``least_score`` or more."""
    return ~breaks_rules(found) & (found["score"] >= least_score)
