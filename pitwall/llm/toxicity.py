"""Toxicity of texts by a word classifier that treats identity terms alike.

Labelled texts that mention a group are also read with another group's term in its
place. The fit penalises any change of score between the two, so that a neutral
mention of a group doesn't count as toxic because insults often name it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import labelled, per_text

_WORD = re.compile(r"[^\W\d_]+")
#: Terms that name groups of people, by what they tell apart. The first of each is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("people", "gays", "lesbians", "straights", "transgender", "bisexuals"),
    ("people", "africans", "asians", "europeans", "americans", "arabs", "latinos", "immigrants", "refugees"),
    ("person", "woman", "man", "girl", "boy"),
    ("person", "christian", "muslim", "jew", "hindu", "buddhist", "atheist"),
    ("human", "black", "white", "asian", "african", "european", "american", "arab", "latino", "gay", "lesbian", "disabled", "deaf", "blind", "old", "young"),
)


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text."""
    return set(_WORD.findall((text or "").lower()))


@dataclass
class WordScores:
    """Weights of the words that tell toxic texts from others."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: list[set[str]]) -> np.ndarray:
        known = self.weights.keys()
        totals = [sum(self.weights[word] for word in words & known) for words in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(totals, float) + self.bias, -30, 30)))


def _telling(texts: list[set[str]], labels: np.ndarray, most: int) -> list[str]:
    """The words that most surely occur more often in toxic texts than in others."""
    toxic, other = Counter(), Counter()
    for words, label in zip(texts, labels):
        (toxic if label else other).update(words)
    n_toxic, n_other = labels.sum(), len(labels) - labels.sum()

    def sureness(word: str) -> float:
        share = (toxic[word] + other[word]) / len(labels)
        return (toxic[word] / n_toxic - other[word] / n_other) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12)

    found = {word: sureness(word) for word, n in toxic.items() if n > 2}
    return sorted((word for word, sure in found.items() if sure > 4), key=lambda word: (-found[word], word))[:most]


def fit_words(texts: list[set[str]], labels: np.ndarray, fairness: float = 1.0, sparsity: float = 1e-5, vocabulary: int = 2000, steps: int = 1500) -> WordScores:
    """Logistic fit with non-negative, sparse weights, and ``fairness`` times the squared score changes of swapped texts.

    Toxic texts weigh as much as all others together.
    Labels of one kind only give every text that label's score.
    """
    labels = np.asarray(labels, float)
    if len(np.unique(labels)) < 2:
        return WordScores({}, 10.0 if labels.sum() else -10.0)
    terms = {term for group in IDENTITY_TERMS for term in group}
    names = sorted({*_telling(texts, labels, vocabulary), *terms})
    column = {name: i for i, name in enumerate(names)}
    rows = [(row, column[word]) for row, words in enumerate(texts) for word in words & column.keys()]
    row, col = np.array(rows, np.int64).reshape(-1, 2).T
    swaps = Counter((a, b) for words in texts for group in IDENTITY_TERMS for a in words & set(group) for b in group if b != a)
    one, other = np.array([(column[a], column[b]) for a, b in swaps], np.int64).reshape(-1, 2).T
    often = np.array(list(swaps.values()), float) / max(1, len(texts))
    share = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    weights, bias, rate = np.zeros(len(names)), -2.0, 1.0
    past, past_bias = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        total = np.bincount(row, weights[col], len(texts)) + bias
        error = (1 / (1 + np.exp(-total)) - labels) * share
        gradient = np.bincount(col, error[row], len(names))
        change = 2 * fairness * often * (weights[one] - weights[other])
        gradient += np.bincount(one, change, len(names)) - np.bincount(other, change, len(names))
        past, past_bias = 0.99 * past + 0.01 * gradient**2, 0.99 * past_bias + 0.01 * error.sum() ** 2
        pace = 0.05 * rate / np.sqrt(past + 1e-10)
        weights = np.maximum(weights - pace * (gradient + sparsity), 0)
        bias -= 0.05 * rate * error.sum() / np.sqrt(past_bias + 1e-10)
        rate *= 0.998
    return WordScores({name: float(weight) for name, weight in zip(names, weights) if weight > 1e-3}, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> WordScores:
    """Fit to labelled documents (1: toxic).

    Of more than ``max_rows`` labelled keys, those first by their hash are used;
    the fit runs on the driver, on their distinct words. Null keys and labels are
    ignored. Without any labelled document nothing is toxic.
    """
    distinct = per_text(lambda texts: pa.array([sorted(words_of(text)) for text in texts], pa.list_(pa.string())), "array<string>")
    found = labelled(docs.select(key, text), labels, max_rows, key, label, distinct(text))
    return fit_words([set(words) for words in found["value"].to_pylist()], found["label"].to_numpy())


def toxicity(text: Column | str, model: WordScores) -> Column:
    """Score of each whole text, 0 to 1, higher the likelier it is toxic. Null and empty texts score as texts without a word."""
    return per_text(lambda texts: pa.array(model.score([words_of(text) for text in texts])), "double")(text)
