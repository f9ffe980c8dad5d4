"""Secrets in texts: fixed patterns, and a character convolutional network that adds what they miss.

Every run of characters that could be a key is a candidate. The network reads the
candidate with its surroundings, a long one in overlapping views of which the highest
score counts, and is trained on labelled findings; its threshold
is set on findings held back from training so that few secrets are missed.
"""

from __future__ import annotations

import math
import random
import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import SPANS, per_text, spans_array

#: Kinds of findings in their order; the last is what only the network finds.
KINDS = ("assign", "access", "hex", "other")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_SIGN = re.compile(r"[A-Za-z0-9]")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all fixed-pattern findings, by start and then kind."""
    found = [("assign", *match.span()) for match in _ASSIGN.finditer(text) if len(match[2]) >= 12]
    found += [("access", *match.span()) for match in _ACCESS.finditer(text)]
    found += [("hex", *match.span()) for match in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Unbroken runs that hold letters and digits, as (kind, start, end)."""
    return [("other", *match.span()) for match in _RUN.finditer(text) if _LETTER.search(match[0]) and _DIGIT.search(match[0])]


def open_parts(runs: list[tuple[str, int, int]], fixed: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """The stretches of the runs outside all fixed findings, as (number of the run, start, end).

    Both lists are in order of their starts.
    """
    found, at, reach = [], 0, 0
    for run, (_, start, end) in enumerate(runs):
        last = max(start, reach)
        while at < len(fixed) and fixed[at][1] < end:
            if fixed[at][1] > last:
                found.append((run, last, fixed[at][1]))
            reach = max(reach, fixed[at][2])
            last, at = max(last, reach), at + 1
        if last < end:
            found.append((run, last, end))
    return found


#: Characters before, of and after a candidate in one view, and from one view of it to the next.
_BEFORE, _OWN, _AFTER, _STEP = 20, 32, 8, 8
_ALPHABET = {c: i + 1 for i, c in enumerate("0123456789" + string.ascii_lowercase + string.ascii_uppercase + " _-+/=.:\"'@")}
_WIDTH = 5


def _view(text: str, start: int, end: int) -> list[int]:
    """The candidate and its surroundings as numbers, the candidate's own characters in a range apart."""
    before = text[max(0, start - _BEFORE) : start].rjust(_BEFORE)
    own, after = text[start : min(end, start + _OWN)].ljust(_OWN), text[end : end + _AFTER].ljust(_AFTER)
    around = [_ALPHABET.get(c, 0) for c in before + after]
    return around[:_BEFORE] + [_ALPHABET.get(c, 0) + len(_ALPHABET) + 1 for c in own] + around[_BEFORE:]


def _view_starts(start: int, end: int) -> list[int]:
    """Where the views of a candidate begin; together they show all of it, the last one its end."""
    return [*range(start, end - _OWN, _STEP), max(start, end - _OWN)]


@dataclass
class Network:
    """One convolution, pooled by maximum and mean, and a linear layer; with its calibration and threshold."""

    filters: np.ndarray  # width x characters x filters
    dense: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        steps = views.shape[1] - _WIDTH + 1
        maps = np.maximum(sum(self.filters[k][views[:, k : k + steps]] for k in range(_WIDTH)), 0)
        pooled = np.concatenate([maps.max(axis=1), maps.mean(axis=1)], axis=1)
        return maps, pooled, pooled @ self.dense + self.bias[0]

    def probability(self, views: np.ndarray) -> np.ndarray:
        """Calibrated probability of a secret, in blocks of bounded size."""
        raw = [self._forward(views[at : at + 1000])[2] for at in range(0, len(views), 1000)]
        return 1 / (1 + np.exp(-self.slope * np.concatenate([*raw, np.zeros(0)]) - self.shift))

    def highest(self, texts: list[str], places: list[tuple[int, int, int]]) -> np.ndarray:
        """The highest probability among the views of each place, a (text number, start, end)."""
        views = [(at, row, start, end) for at, (row, first, end) in enumerate(places) for start in _view_starts(first, end)]
        best = np.zeros(len(places))
        for first in range(0, len(views), 1000):
            some = views[first : first + 1000]
            scores = self.probability(np.array([_view(texts[row], start, end) for _, row, start, end in some]))
            np.maximum.at(best, [at for at, *_ in some], scores)
        return best

    def learn(self, views: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step down the gradient of the mean log loss."""
        maps, pooled, raw = self._forward(views)
        error = (1 / (1 + np.exp(-raw)) - labels) / len(labels)
        towards = error[:, None] * self.dense
        n, steps, width = maps.shape
        back = np.repeat(towards[:, None, width:] / steps, steps, axis=1)
        np.put_along_axis(back, maps.argmax(axis=1)[:, None], towards[:, None, :width] + towards[:, None, width:] / steps, axis=1)
        back *= maps > 0
        for k in range(_WIDTH):
            np.subtract.at(self.filters[k], views[:, k : k + steps], rate * back)
        self.dense -= rate * pooled.T @ error
        self.bias -= rate * error.sum()


def labelled_findings(rows: int = 1600, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """Labelled findings: (text, start, end, 1 for a secret or 0). All keys and names in them are made up by rule."""
    chance = random.Random(seed)
    pick = lambda letters, n: "".join(chance.choices(letters, k=n))
    everything, words = string.ascii_letters + string.digits, "build report final draft model image photo chapter section table invoice summary page user data".split()
    more = "about world street garden music history people change weather project north school travel review health design price kitchen local support winter family video library author market question science".split()
    join = lambda mark, n: mark.join(chance.choices(words, k=n))
    secrets = [
        lambda: pick(everything, chance.randrange(20, 60)), lambda: pick(everything + "+/", 40), lambda: pick(everything + "-_", 32) + "=",
        lambda: chance.choice(["sk_live_", "ghp_", "xoxb-", "key-", "pat_"]) + pick(everything, 30), lambda: pick("0123456789ABCDEF", 32), lambda: pick(string.digits + string.ascii_lowercase, 36),
    ]
    others = [
        lambda: f"{join('_', 3)}_{pick(string.digits, 4)}", lambda: f"{join('-', 3)}-{pick(string.digits, 2)}", lambda: f"{join('/', 3)}/{pick(string.digits, 5)}", lambda: f"{join('', 3)}{pick(string.digits, 2)}",
        lambda: chance.choice("/-_=").join(chance.choices(words + more, k=chance.randrange(4, 12))) + chance.choice("/-_=") + pick(string.digits, chance.randrange(1, 5)),
        lambda: f"2024-05-{pick('012', 2)}T{pick('01', 2)}-{pick('012345', 2)}Z", lambda: f"{join('', 2).upper()}-{pick(string.digits, 8)}", lambda: join("=", 2) + pick(string.digits, 1) + join("", 2),
    ]
    lead = ["see", "the file", "uses", "with", "key", "auth", "bearer", "credential:", "access", "login", "page", "id", "open", "called"]
    table = []
    for _ in range(rows):
        secret = chance.random() < 0.5
        before = f"{join(' ', 2)} {chance.choice(lead)}{chance.choice([' ', ' ', ': ', '=', ' = '])}{chance.choice(['', '', chr(34)])}"
        found = chance.choice(secrets if secret else others)()
        table.append((f"{before}{found}{chance.choice([' ', '. ', chr(34) + ' '])}{join(' ', 2)}", len(before), len(before) + len(found), int(secret)))
    return table


def fit_network(table: list[tuple[str, int, int, int]], recall: float = 0.98, rounds: int = 16, filters: int = 24, seed: int = 3) -> Network:
    """Train on four fifths of the findings; calibrate on the rest.

    The threshold is the highest up to even odds that still finds ``recall`` of the secrets held back.
    """
    chance = np.random.default_rng(seed)
    starts = [_view_starts(start, end) for _, start, end, _ in table]
    views = np.array([_view(text, at, end) for (text, _, end, _), own in zip(table, starts) for at in own])
    owner = np.repeat(np.arange(len(table)), [len(own) for own in starts])
    truth = np.array([label for *_, label in table], float)
    labels, rest = truth[owner], np.flatnonzero(owner % 5)
    network = Network(chance.normal(0, 0.1, (_WIDTH, 2 * (len(_ALPHABET) + 1), filters)), chance.normal(0, 0.1, 2 * filters), np.zeros(1))
    for turn in range(rounds):
        chance.shuffle(rest)
        for at in range(0, len(rest), 32):
            some = rest[at : at + 32]
            network.learn(views[some], labels[some], 0.5 * (1 - turn / rounds))
    held = owner % 5 == 0
    raw = np.maximum.reduceat(network._forward(views[held])[2], np.unique(owner[held], return_index=True)[1])
    labels = truth[::5]
    for _ in range(300):
        off = 1 / (1 + np.exp(-network.slope * raw - network.shift)) - labels
        network.slope -= 0.1 * float((off * raw).mean())
        network.shift -= 0.1 * float(off.mean())
    scores = np.sort(1 / (1 + np.exp(-network.slope * raw[labels == 1] - network.shift)))
    network.threshold = min(0.5, float(scores[math.floor((1 - recall) * len(scores))]))
    return network


def _all_spans(network: Network, texts: list[str | None]) -> pa.Array:
    texts = [text or "" for text in texts]
    fixed = [pattern_spans(text) for text in texts]
    runs = [candidates(text) for text in texts]
    # A stretch without letters and digits, such as the dash after a number, can't be secret.
    parts = [(row, *part) for row, text in enumerate(texts) for part in open_parts(runs[row], fixed[row]) if _SIGN.search(text, part[1], part[2])]
    scores = network.highest(texts, [(row, start, end) for row, _, start, end in parts])
    result = [[(*span, True) for span in spans] for spans in fixed]
    for row, run in sorted({(row, run) for (row, run, *_), score in zip(parts, scores) if score >= network.threshold}):
        result[row].append((*runs[row][run], False))
    return spans_array([sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))) for spans in result])


def secrets(text: Column | str, network: Network | None = None) -> Column:
    """All secrets of each whole text as spans of KINDS, by start and then kind.

    ``by_pattern`` tells the fixed findings from those that the network adds. The
    network judges what fixed findings leave of a run, and adds the whole run. Without
    a ``network``, one is trained on ``labelled_findings``. Null and empty texts have no spans.
    """
    return per_text(partial(_all_spans, network or fit_network(labelled_findings())), SPANS)(text)


def _redacted(network: Network, mark: str, texts: list[str | None]) -> pa.Array:
    result = []
    for text, spans in zip(texts, _all_spans(network, texts).to_pylist()):
        parts, last = [], 0
        for span in spans:
            if span["start"] >= last:
                parts += [text[last : span["start"]], mark]
            last = max(last, span["end"])
        result.append(text if text is None else "".join([*parts, text[last:]]))
    return pa.array(result, pa.string())


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", network: Network | None = None) -> DataFrame:
    """The documents with ``mark`` in place of every secret; overlapping findings give one mark. Null texts stay null."""
    return docs.withColumn(text, per_text(partial(_redacted, network or fit_network(labelled_findings()), mark), "string")(text))
