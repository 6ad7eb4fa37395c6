"""Cutting texts where no tokenizer token can cross, and remembering what each segment gives.

The supported tokenizers (GPT-2 style byte-level BPE and lower-casing word BPE)
never build a token from a non-space character and the white space after it.
A text can therefore be cut before every run of white space, and each segment
encoded on its own.  Texts repeat their words, so most segments are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

T = TypeVar("T")

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")

#: Characters of text whose segments are held in memory at a time.
WINDOW = 1_000_000


def windows(text: str, size: int = WINDOW) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, each cut before a run of white space."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def segments(text: str) -> tuple[str, list[str]]:
    """The first segment, and the others without the space that each begins with."""
    if _SPACE_AFTER_SPACE.search(text):
        first, *rest = _CUT.split(text)
        return first, [s[1:] for s in rest]
    first, *rest = text.split(" ")
    return first, rest


#: A mark that ends a segment after a letter up to U+00FF is a token of its own, so both parts can be looked up apart.
_MARKS = frozenset(".,;:!?")


class SegmentCache(Generic[T]):
    """Values of segments, computed for many new segments at a time.

    ``compute`` maps a list of strings to the list of their values, and
    ``combine`` joins the values of neighbouring strings.  Values not asked for
    again are forgotten once ``limit`` others have been.
    """

    def __init__(self, compute: Callable[[list[str]], list[T]], combine: Callable[[Iterable[T]], T], limit: int = 300_000):
        self._compute, self._combine, self._limit = compute, combine, limit
        self._marks = dict(zip(sorted(_MARKS), compute(sorted(_MARKS)), strict=True))
        self._recent, self._older = {}, {}

    def _values(self, texts: list[str]) -> list[list[T]]:
        """For each text the values of its segments in order."""
        split = [segments(t) for t in texts]
        recent, older = self._recent, self._older
        if len(recent) > self._limit:
            self._recent, self._older = recent, older = {}, recent
        new = set().union(*(rest for _, rest in split)).difference(recent)
        marked = {s for s in new if s[-1:] in _MARKS and s[-2:-1].isalpha() and s[-2] < "\u0100"}
        new = (new - marked).union(s[:-1] for s in marked).difference(recent)
        known = new.intersection(older)
        recent.update((s, older[s]) for s in known)
        new = list(new - known)
        found = self._compute([first for first, _ in split] + [" " + s for s in new])
        recent.update(zip(new, found[len(split) :], strict=True))
        recent.update([(s, self._combine((recent[s[:-1]], self._marks[s[-1]]))) for s in marked])
        return [[head, *map(recent.__getitem__, rest)] for head, (_, rest) in zip(found, split, strict=False)]

    def combined(self, texts: Iterable[str]) -> Iterator[T]:
        """The combined value of each text."""
        combine = self._combine
        group, size = [], 0
        for text in texts:
            if size + len(text) > WINDOW:
                yield from map(combine, self._values(group))
                group, size = [], 0
            if len(text) > WINDOW:
                yield combine(combine(self._values([w])[0]) for w in windows(text))
            else:
                group.append(text)
                size += len(text)
        yield from map(combine, self._values(group))
