"""Licence notices in texts, by patience alignment with known notices.

Text and notice are anchored at words that occur once in both. The longest run of
anchors in the same order is kept, and the gaps between them are aligned in the
same way. The share of the notice's words that find a partner is its coverage. The
words that name the licence and its version must all find one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import partial
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column

from pitwall.llm.texts import per_text

_GNU = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)
_TEXTS = files(__package__) / "license_texts"
#: Notices by licence, as authors put them into their texts: short ones, file headers, and whole licence texts.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "mit": "Released under the MIT License.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "all-rights-reserved": "All rights reserved.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."
    ),
    "bsd": "Released under the BSD License.",
    "isc": "Released under the ISC License.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "gpl-2.0-header": _GNU.format("General Public License", "2"),
    "gpl-3.0-header": _GNU.format("General Public License", "3"),
    "lgpl-2.1-header": _GNU.format("Lesser General Public License", "2.1"),
    "lgpl-3.0-header": _GNU.format("Lesser General Public License", "3"),
    "agpl-3.0-header": _GNU.format("Affero General Public License", "3"),
    "mpl-2.0-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "agpl-3.0-title": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007. Copyright (C) 2007 Free Software Foundation, Inc. "
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
    ),
    **{
        f"{name}-text": (_TEXTS / f"{name}.txt").read_text("utf-8")
        for name in ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "mpl-2.0", "apache-2.0", "cc0-1.0", "isc", "unlicense")
    },
}
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Words of a short notice that may be missing; the others name the licence.
_PLAIN = frozenset("a all an and are code distributed file in is it licence licensed license made of or project released rights software terms the this under version work".split())
_SHORT = 15
#: A whole licence text names itself within its first words; further on it may name others.
_TITLE, _LONG = 10, 100
#: Words that name a licence in a longer notice, beside version numbers.
_NAMES = frozenset("affero apache bsd cc commons creative eclipse gnu isc lesser library mit mozilla unlicense".split())
#: Within a notice that names its licence, each of these words makes it another one.
_CHANGES = frozenset("affero lesser library nc nd sa noncommercial noderivatives noderivs sharealike".split())


def naming(notice: list[str]) -> set[int]:
    """Places of the words that name the notice's licence and version."""
    if len(notice) <= _SHORT:
        return {at for at, word in enumerate(notice) if word not in _PLAIN}
    return {at for at, word in enumerate(notice[: _TITLE if len(notice) > _LONG else None]) if word in _NAMES or word[0].isdigit()}


def _same_license(pairs: list[tuple[int, int]], text: list[str], names: set[int]) -> bool:
    """Whether all names of the notice align and no word between them makes it another licence."""
    if not names:
        return True
    aligned = {there: at for at, there in pairs}
    if not names <= aligned.keys():
        return False
    own, last = set(aligned.values()), aligned[max(names)]
    return not any(text[at] in _CHANGES and at not in own for at in range(pairs[0][0], last))


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, in which the second rises too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, (_, there) in enumerate(pairs):
        pile = bisect_left(tops, there)
        tops[pile : pile + 1] = [there]
        before.append(ends[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [at]
    chain, at = [], ends[-1] if ends else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def align(text: list[str], notice: list[str], text_from: int = 0, notice_from: int = 0) -> list[tuple[int, int]]:
    """Pairs (word of the text, word of the notice) of the patience alignment, in order."""
    in_text, in_notice = Counter(text), Counter(notice)
    place = {word: at for at, word in enumerate(notice)}
    anchors = _in_order([(at, place[word]) for at, word in enumerate(text) if in_text[word] == 1 == in_notice[word]])
    if not anchors:
        return []
    found, last_text, last_notice = [], 0, 0
    for at, there in [*anchors, (len(text), len(notice))]:
        found += align(text[last_text:at], notice[last_notice:there], text_from + last_text, notice_from + last_notice)
        if at < len(text):
            found.append((text_from + at, notice_from + there))
        last_text, last_notice = at + 1, there + 1
    return found


class Notice:
    """A notice's words, which of them name its licence, and how many may be missing."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.words = name, [word.lower() for word in _WORD.findall(text)]
        self.names, self.counts = naming(self.words), Counter(self.words)
        self.required = {self.words[at] for at in self.names}
        self.missing = next(n for n in range(len(self.words), -1, -1) if len(self.words) - n >= coverage * len(self.words))

    def possible(self, present: set[str]) -> bool:
        """Whether a text of these words can hold the notice."""
        return self.required <= present and sum(self.counts[word] for word in self.counts.keys() - present) <= self.missing

    def clues(self, places: dict[str, list[int]]) -> list[int]:
        """Places in a text of the rarest words of which the notice can't lack all."""
        if self.required:
            return min((places[word] for word in self.required), key=len)
        found, left = [], self.missing
        for word in sorted(self.counts, key=lambda word: len(places.get(word, ()))):
            found += places.get(word, ())
            left -= self.counts[word]
            if left < 0:
                break
        return sorted(found)


def _find(notices: list[Notice], coverage: float, text: str | None) -> list[dict]:
    """The notices of one text, the one with most aligned words where several fit one place."""
    text = text or ""
    lower = [word.lower() for word in _WORD.findall(text)]
    present = set(lower)
    notices = [notice for notice in notices if notice.possible(present)]
    if not notices:
        return []
    words = list(_WORD.finditer(text))
    places: dict[str, list[int]] = {}
    for at, word in enumerate(lower):
        places.setdefault(word, []).append(at)
    found = []
    for order, notice in enumerate(notices):
        size, done = len(notice.words), 0
        for at in notice.clues(places):
            if at < done:
                continue
            first = max(done, at - size)
            pairs = align(lower[first : at + size], notice.words, first)
            share = len(pairs) / size
            if pairs and share >= coverage and _same_license(pairs, lower, notice.names):
                done = pairs[-1][0] + 1
                place = {"start": words[pairs[0][0]].start(), "end": words[pairs[-1][0]].end()}
                found.append((-len(pairs), -share, order, {"license": notice.name, "coverage": share, **place}))
    kept: list[dict] = []
    for *_, one in sorted(found, key=lambda entry: entry[:3]):
        if all(one["end"] <= other["start"] or other["end"] <= one["start"] for other in kept):
            kept.append(one)
    return sorted(kept, key=lambda one: one["start"])


_TYPE = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(notices: dict[str, str], coverage: float, texts: list[str | None]) -> pa.Array:
    known = [Notice(name, notice, coverage) for name, notice in notices.items() if _WORD.search(notice)]
    return pa.array([_find(known, coverage, text) for text in texts], _TYPE)


def license_notices(text: Column | str, notices: dict[str, str] = NOTICES, coverage: float = 0.8) -> Column:
    """The licence notices of each whole text: ``license``, ``coverage``, ``start`` and ``end``, in order.

    A notice counts if at least ``coverage`` of its words align, among them all that
    name the licence and its version. Where several fit
    one place the one with most aligned words is kept, then the best covered, then the
    first of ``notices``. Null and empty texts have none.
    """
    return per_text(partial(_scan, notices, coverage), "array<struct<license:string,coverage:double,start:int,end:int>>")(text)
