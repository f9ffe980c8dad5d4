"""Personal data in texts: fixed patterns, and a conditional random field that adds what they miss.

The field labels the words and marks around digits and address signs by their
shapes. It is trained on a small labelled table and decoded by Viterbi for all
windows of a block of texts at once.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from pitwall.llm.texts import SPANS, per_text, spans_array, uncovered

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can't begin within a run of digits: where the whole run fails, so does its end.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


#: What a finding of each kind must fulfil beside its pattern.
_VALID = {
    "email": lambda found: True,
    "ip": lambda found: all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split(".")),
    "card": lambda found: 12 <= len(_digits(found)) <= 19 and _luhn(_digits(found)),
    "phone": lambda found: 9 <= len(_digits(found)) <= 15,
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all fixed-pattern findings, by start and then kind."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append(("email", start, last))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *match.span()) for match in pattern.finditer(text) if _VALID[kind](match[0])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|[\d_]")
#: What the field looks at: the surroundings of digits, address signs and spelt-out ones.
_CLUE = re.compile(r"[0-9@]|[(\[]at[)\]]| at \w+ dot ")
_AROUND = 48
#: Tokens, with the padding of shorter windows, that are decoded together; a longer window is decoded alone.
_TOGETHER = 400_000


def _windows(text: str) -> list[tuple[int, int]]:
    found: list[list[int]] = []
    for match in _CLUE.finditer(text):
        start, end = max(0, match.start() - _AROUND), match.end() + _AROUND
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


def _shape(token: str) -> str:
    if token[0] in "0123456789":
        return f"9x{min(len(token), 20)}"
    if token[0].isalpha():
        return ("A" if token[0].isupper() else "a") + ("" if len(token) == 1 else "A" if token.isupper() else "a")
    return token


def _features(tokens: list[re.Match]) -> Iterator[list[str]]:
    shapes = ["^^", "^", *(_shape(token[0]) for token in tokens), "$", "$$"]
    glued = [a.end() == b.start() for a, b in zip(tokens, tokens[1:])]
    glued = [False, *glued, False]
    return (
        ["bias", f"0{shapes[i + 2]}", f"-1{shapes[i + 1]}", f"+1{shapes[i + 3]}", f"-2{shapes[i]}{shapes[i + 1]}", f"+2{shapes[i + 3]}{shapes[i + 4]}",
         f"w{token[0].lower()}", f"p{tokens[i - 1][0].lower() if i else ''}", f"n{tokens[i + 1][0].lower() if i + 1 < len(tokens) else ''}",
         f"g{glued[i]}{glued[i + 1]}{shapes[i + 2]}"]
        for i, token in enumerate(tokens)
    )


@dataclass
class Field:
    """A trained linear-chain field; label 0 is none, the others are KINDS in order."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, windows: list[list[re.Match]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores by window and token, padded with zeros, and each window's length."""
        lengths = np.array([len(tokens) for tokens in windows])
        scores = np.zeros((len(windows), int(lengths.max(initial=0)), len(self.move)))
        for row, tokens in enumerate(windows):
            for at, names in enumerate(_features(tokens)):
                scores[row, at] = self.emit[[self.features[name] for name in names if name in self.features]].sum(axis=0)
        return scores, lengths

    def decode(self, windows: list[list[re.Match]]) -> list[np.ndarray]:
        """The most likely labels of each window's tokens, by Viterbi over all windows together."""
        scores, lengths = self.scores(windows)
        best, came = scores[:, :1].sum(axis=1), np.zeros((scores.shape[1], len(windows), len(self.move)), np.int8)
        for at in range(1, scores.shape[1]):
            through = best[:, :, None] + self.move
            going = (at < lengths)[:, None]
            came[at] = np.where(going, through.argmax(axis=1), np.arange(len(self.move)))
            best = np.where(going, through.max(axis=1) + scores[:, at], best)
        path = np.zeros((len(windows), scores.shape[1]), np.int8)
        path[:, -1] = best.argmax(axis=1)
        for at in range(scores.shape[1] - 1, 0, -1):
            path[:, at - 1] = came[at, np.arange(len(windows)), path[:, at]]
        return [path[row, :length] for row, length in enumerate(lengths)]


def labelled_examples(seed: int = 5) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A small labelled table: sentences with (kind, start, end) spans. All data in it is made up by rule."""
    chance = random.Random(seed)
    number = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    name = lambda: chance.choice("anna ben carla dora emil fred gina hugo iris jon".split()) + chance.choice([".", "_", ""]) + chance.choice("berg stone wood lake hill".split())
    host = lambda: chance.choice("mail post web home office".split()) + chance.choice(["", number(1)])
    end = lambda: chance.choice("com org net edu".split())
    forms = {
        "email": [lambda: f"{name()} at {host()} dot {end()}", lambda: f"{name()} (at) {host()}.{end()}", lambda: f"{name()}[at]{host()}[dot]{end()}", lambda: f"{name()}@{host()}.{end()}"],
        "ip": [lambda: ".".join(str(chance.randrange(256)) for _ in range(4))],
        "card": [lambda: " ".join(number(4) for _ in range(4)), lambda: number(16), lambda: ".".join(number(4) for _ in range(4))],
        "phone": [lambda: f"({number(3)}) {number(3)}-{number(4)}", lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"+{number(2)} {number(3)} {number(7)}", lambda: f"{number(3)}.{number(3)}.{number(4)}"],
    }
    others = [
        lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}:{number(2)}", lambda: f"version {number(1)}.{number(1)}", lambda: f"{number(1)}.{number(2)}.{number(1)}",
        lambda: f"${number(2)},{number(3)}.{number(2)}", lambda: f"order {number(8)}", lambda: f"page {number(3)}", lambda: number(5), lambda: f"{number(3)}-{number(3)}", lambda: f"room {number(3)} at noon",
        lambda: "".join(chance.choice("0123456789abcdef") for _ in range(32)), lambda: f"{number(4)} - {number(4)}", lambda: f"ISBN {number(3)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
    ]
    words = "the report was sent on time and we will call or write again with more about it, thanks. see you there; then please reply to".split()
    table = []
    for _ in range(320):
        text, spans = " ".join(chance.choices(words, k=chance.randrange(1, 7))), []
        for _ in range(chance.randrange(1, 3)):
            kind = chance.choice([*forms, "", ""])
            found = chance.choice(forms[kind] if kind else others)()
            text += " "
            if kind:
                spans.append((kind, len(text), len(text) + len(found)))
            text += found + chance.choice(["", ".", ","]) + " " + " ".join(chance.choices(words, k=chance.randrange(1, 7)))
        table.append((text, spans))
    return table


def fit_field(table: list[tuple[str, list[tuple[str, int, int]]]], steps: int = 60, ridge: float = 1e-3) -> Field:
    """Fit the field to a small labelled table by gradient ascent on its likelihood."""
    windows = [list(_TOKEN.finditer(text)) for text, _ in table]
    named = [list(_features(tokens)) for tokens in windows]
    features = {name: i for i, name in enumerate(sorted({name for tokens in named for names in tokens for name in names}))}
    states, longest = len(KINDS) + 1, max(map(len, windows))
    lengths = np.array([len(tokens) for tokens in windows])
    gold = np.zeros((len(table), longest), np.int64)
    at_row, at_token, at_feature = [], [], []
    for row, ((_, spans), tokens) in enumerate(zip(table, windows)):
        for at, token in enumerate(tokens):
            gold[row, at] = next((KINDS.index(kind) + 1 for kind, start, end in spans if start <= token.start() < end), 0)
            for name in named[row][at]:
                at_row.append(row), at_token.append(at), at_feature.append(features[name])
    inside = np.arange(longest) < lengths[:, None]
    one = np.eye(states)[gold] * inside[..., None]
    moves = np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])
    field = Field(features, np.zeros((len(features), states)), np.zeros((states, states)))
    pace = [np.full_like(field.emit, 1e-6), np.full_like(field.move, 1e-6)]
    for _ in range(steps):
        scores = np.zeros((len(table), longest, states))
        np.add.at(scores, (at_row, at_token), field.emit[at_feature])
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for at in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, at - 1, :, None] + field.move, axis=1) + scores[:, at]
            ahead[:, at] = np.where(inside[:, at, None], step, ahead[:, at - 1])
        for at in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(field.move + (scores[:, at + 1] + behind[:, at + 1])[:, None], axis=2)
            behind[:, at] = np.where(inside[:, at + 1, None], step, behind[:, at + 1])
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - whole) * inside[..., None]
        both = np.exp(ahead[:, :-1, :, None] + field.move + (scores[:, 1:] + behind[:, 1:])[:, :, None] - whole[..., None]) * inside[:, 1:, None, None]
        emit = np.zeros_like(field.emit)
        np.add.at(emit, at_feature, (one - chance)[at_row, at_token])
        for weights, gradient, past in zip((field.emit, field.move), (emit, moves - both.sum(axis=(0, 1))), pace):
            gradient -= ridge * len(table) * weights
            past += gradient**2
            weights += 0.5 * gradient / np.sqrt(past)
    return field


def _alike(lengths: list[int]) -> Iterator[list[int]]:
    """The numbers of the windows in groups of similar length, each of bounded size with its padding."""
    group: list[int] = []
    for at in sorted(range(len(lengths)), key=lengths.__getitem__):
        if group and (len(group) + 1) * lengths[at] > _TOGETHER:
            yield group
            group = []
        group.append(at)
    if group:
        yield group


def _learned_spans(field: Field, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    places = [(row, start, end) for row, text in enumerate(texts) for start, end in _windows(text)]
    windows = [list(_TOKEN.finditer(texts[row], start, end)) for row, start, end in places]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for group in _alike([len(tokens) for tokens in windows]):
        for at, labels in zip(group, field.decode([windows[at] for at in group])):
            row, tokens = places[at][0], windows[at]
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
            for first, end in zip(cuts, cuts[1:]):
                if end > first and labels[first]:
                    found[row].append((KINDS[labels[first] - 1], tokens[first].start(), tokens[end - 1].end()))
    return found


def _plausible(kind: str, found: str) -> bool:
    """Whether a learned span holds what its kind needs; an address may be spelt out."""
    if kind == "email":
        return bool(re.fullmatch(r"[\w.+-]+\s*(?:@|\bat\b|[(\[]\s*at\s*[)\]])\s*[\w-]+(?:\s*(?:\.|\bdot\b|[(\[]\s*dot\s*[)\]])\s*[\w-]+)+", found))
    if kind == "ip":
        return bool(_IP.fullmatch(found)) and _VALID[kind](found)
    if kind == "phone":
        return 9 <= len(_digits(found)) <= 15 and not found.isdigit()
    return _VALID[kind](found)


def _all_spans(field: Field, texts: list[str | None]) -> pa.Array:
    texts = [text or "" for text in texts]
    result = []
    for text, learned in zip(texts, _learned_spans(field, texts)):
        fixed = pattern_spans(text)
        more = uncovered([span for span in learned if _plausible(span[0], text[span[1] : span[2]])], fixed)
        spans = [(*span, True) for span in fixed] + [(*span, False) for span in more]
        result.append(sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))))
    return spans_array(result)


def private_data(text: Column | str, field: Field | None = None) -> Column:
    """All personal data of each whole text as spans of KINDS, by start and then kind.

    ``by_pattern`` tells the fixed findings from those that the field adds. Without
    a ``field``, one is trained on ``labelled_examples``. Null and empty texts have no spans.
    """
    return per_text(partial(_all_spans, field or fit_field(labelled_examples())), SPANS)(text)
