"""Trigram queries for regular expressions, and a trigram index over a batch of texts.

A pattern such as ``(password|token)=\\w+`` can only match where all trigrams of
"password" or all of "token" occur. The query is read off the parsed pattern as a
conjunction of alternatives; a pattern without a fixed run of three characters has none.
"""

from __future__ import annotations

import re
from re import _constants as kind
from re import _parser

import numpy as np

MOST_STRINGS = 64
Query = list[frozenset[bytes]]


def _product(left: set[str], right: set[str]) -> set[str] | None:
    return {a + b for a, b in ((a, b) for a in left for b in right)} if len(left) * len(right) <= MOST_STRINGS else None


def _exact(node) -> set[str] | None:
    """All strings a node can match, if they are few."""
    op, value = node
    if op is kind.LITERAL:
        return {chr(value)} if value < 128 else None
    if op is kind.AT:
        return {""}
    if op is kind.IN:
        chars = {chr(v) for k, v in value if k is kind.LITERAL and v < 128}
        return chars if len(chars) == len(value) <= 8 else None
    if op is kind.SUBPATTERN:
        return _exact_all(value[-1])
    if op is kind.BRANCH:
        found = [_exact_all(b) for b in value[1]]
        return None if None in found else set().union(*found)
    if op is kind.MAX_REPEAT and value[1] <= 4:
        once, out = _exact_all(value[2]), set()
        for times in range(value[0], value[1] + 1):
            grown = {""}
            for _ in range(times):
                grown = once and grown and _product(grown, once)
            if not grown:
                return None
            out |= grown
        return out if len(out) <= MOST_STRINGS else None
    return None


def _exact_all(nodes) -> set[str] | None:
    out: set[str] | None = {""}
    for node in nodes:
        found = _exact(node)
        out = found and _product(out, found)
        if not out:
            return None
    return out


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Alternatives, one of which must occur, for each fixed part of the pattern."""
    clauses: list[set[str]] = []

    def walk(nodes) -> None:
        run = {""}
        for op, value in nodes:
            found = _exact((op, value))
            joined = found and _product(run, found)
            if joined:
                run = joined
                continue
            clauses.append(run)
            run = found or {""}
            if found is None and op is kind.SUBPATTERN:
                walk(value[-1])
            elif found is None and op is kind.MAX_REPEAT and value[0]:
                walk(value[2])
        clauses.append(run)

    walk(_parser.parse(pattern, flags))
    return [frozenset(s.lower().encode() for s in c) for c in clauses if min(map(len, c)) >= 3]


def trigrams(text: bytes) -> list[int]:
    return [int.from_bytes(text[i:i + 3]) for i in range(len(text) - 2)]


class TrigramIndex:
    """Which texts of a batch hold each trigram that the queries ask for (A-Z lower-cased)."""

    def __init__(self, texts: list[bytes], queries: list[Query]):
        wanted = sorted({t for q in queries for c in q for s in c for t in trigrams(s)})
        self.size = len(texts)
        self.postings: dict[int, np.ndarray] = {}
        if not wanted:
            return
        wanted = np.array(wanted, dtype=np.uint32)
        # Two bytes decide most positions; the rest are looked up in full.
        pairs = np.zeros(1 << 16, dtype=bool)
        pairs[wanted >> 8] = True
        joined = np.frombuffer(b"\n\n".join(texts).lower() + b"\n\n", dtype=np.uint8)
        starts = np.cumsum([0] + [len(t) + 2 for t in texts])
        at = np.flatnonzero(pairs[(joined[:-2].astype(np.uint16) << 8) | joined[1:-1]])
        code = (joined[at].astype(np.uint32) << 16) | (joined[at + 1].astype(np.uint32) << 8) | joined[at + 2]
        place = np.minimum(np.searchsorted(wanted, code), len(wanted) - 1)
        hit = wanted[place] == code
        found = np.unique(place[hit].astype(np.int64) * self.size + np.searchsorted(starts, at[hit], "right") - 1)
        cuts = np.searchsorted(found, np.arange(len(wanted) + 1) * self.size)
        self.postings = {int(w): found[a:b] - i * self.size
                         for i, (w, a, b) in enumerate(zip(wanted, cuts, cuts[1:]))}

    def candidates(self, query: Query) -> np.ndarray:
        """Texts that may match; all of them for a query without clauses."""
        found = np.ones(self.size, dtype=bool)
        for clause in query:
            any_of = np.zeros(self.size, dtype=bool)
            for string in clause:
                all_of = np.ones(self.size, dtype=bool)
                for trigram in trigrams(string):
                    held = np.zeros(self.size, dtype=bool)
                    held[self.postings[trigram]] = True
                    all_of &= held
                any_of |= all_of
            found &= any_of
        return np.flatnonzero(found)


def compiled(pattern: str, ignore_case: bool) -> re.Pattern:
    """ASCII case rules, so that letters like the Kelvin sign never stand for an ASCII letter."""
    return re.compile(pattern, re.ASCII | (re.IGNORECASE if ignore_case else 0))
