"""Paths through many words at once, for models that merge by score.

Every position of a word is reached by one path at most, so the words are followed together,
from their first characters to their last, with one array operation for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

LONGEST_WORD = 40  # characters; the number of array operations grows with the longest word
CODE_BITS = 21  # of a character
SLOTS = 1_000_003
BORDER = 0x110000  # stands between words; no character has this code


class _Table:
    """Numbers by key, looked up for whole arrays."""

    def __init__(self, entries: dict[int, float], kind: type):
        self.keys = np.array([*sorted(entries), np.iinfo(np.int64).max], np.int64)
        self.values = np.array([*(entries[k] for k in self.keys[:-1].tolist()), 0], kind)
        self.taken = np.zeros(SLOTS, bool)  # most keys asked for are missing, and told by this
        self.taken[self.keys[:-1] % SLOTS] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` that have a value, and the values."""
        asked = np.flatnonzero(self.taken[keys % SLOTS])
        wanted = keys[asked]
        at = np.searchsorted(self.keys, wanted)
        known = self.keys[at] == wanted
        return asked[known], self.values[at[known]]


class PiecePaths:
    """The arcs of a model and its merges as tables.

    ``score`` holds the pieces that merging can reach, ``halves`` the last merge of each, ``ids``
    their ids.
    """

    def __init__(self, score: dict[str, float], halves: dict[str, tuple[str, str]], ids: dict[str, int]):
        parts = list(dict.fromkeys([*score, *(h for p in score if len(p) > 1 for h in halves[p])]))
        number = {p: i for i, p in enumerate(parts)}
        self.size = len(parts)
        self.ids = np.array([ids.get(p, -1) for p in parts], np.int32)
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.made = np.array([score[p] if len(p) > 1 else math.inf for p in parts])
        self.left = np.array([number[halves[p][0]] if len(p) > 1 else -1 for p in parts], np.int64)
        self.right = np.array([number[halves[p][1]] if len(p) > 1 else -1 for p in parts], np.int64)
        self.joined = _Table({number[p[:n]] * self.size + number[p[n:]]: s for p, s in score.items()
                              for n in range(1, len(p)) if p[:n] in number and p[n:] in number}, np.float64)
        begun = {"": 0}
        for piece in score:
            for n in range(1, len(piece) + 1):
                begun.setdefault(piece[:n], len(begun))
        self.next = _Table({begun[b[:-1]] << CODE_BITS | ord(b[-1]): i for b, i in begun.items() if b}, np.int64)
        self.ending = np.array([number[b] if b in score else -1 for b in begun], np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``PieceTransducer.stay_apart`` for arrays of pieces."""
        apart, open_ = np.ones(len(left), bool), np.arange(len(left))
        limit, ties = np.full(len(left), -math.inf), np.zeros(len(left), bool)
        while len(open_):
            at, score = self.joined.find(left * self.size + right)
            at = at[(score > limit[at]) | ties[at] & (score == limit[at])]
            apart[open_[at]] = False
            made_left, made_right = self.made[left], self.made[right]
            limit, ties = np.minimum(made_left, made_right), made_right <= made_left
            left, right = np.where(ties, left, self.right[left]), np.where(ties, self.left[right], right)
            more = limit < math.inf
            more[at] = False
            open_, left, right, limit, ties = open_[more], left[more], right[more], limit[more], ties[more]
        return apart

    def _arcs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in the text, and which."""
        at, begun, starts, pieces = np.arange(len(codes)), np.zeros(len(codes), np.int64), [], []
        length = 0
        while len(at):
            known, begun = self.next.find(begun << CODE_BITS | codes[at + length])
            at, length = at[known], length + 1
            ending = self.ending[begun]
            starts.append(at[ending >= 0])
            pieces.append(ending[ending >= 0])
        return np.concatenate(starts), np.concatenate(pieces)

    def solve(self, words: Sequence[str]) -> dict[str, bytes]:
        """Packed ids of the words; those too long, or with characters that have no piece, are left out."""
        words = [w for w in words if 0 < len(w) <= LONGEST_WORD]
        if not words:
            return {}
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes + 1) - 1
        codes = np.full(ends[-1] + 1, BORDER, np.int64)
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        codes[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, pieces = self._arcs(codes)
        steps = starts - np.repeat(ends - sizes, sizes + 1)[starts]  # characters before the arc in its word
        order = np.argsort(steps, kind="stable")
        starts, pieces = starts[order], pieces[order]
        last = np.full(len(codes), -1)  # the piece that leads to a position
        bounds = np.searchsorted(steps[order], np.arange(sizes.max() + 1))
        for step, (a, b) in enumerate(zip(bounds, bounds[1:])):
            start, piece = starts[a:b], pieces[a:b]
            if step:
                before = last[start]
                start, piece, before = start[before >= 0], piece[before >= 0], before[before >= 0]
                apart = self.stay_apart(before, piece)
                start, piece = start[apart], piece[apart]
            last[start + self.lengths[piece]] = piece
        solved = last[ends] >= 0
        on_path, at, begin = np.zeros(len(codes), bool), ends[solved], (ends - sizes)[solved]
        while len(at):
            on_path[at] = True
            at = at - self.lengths[last[at]]
            at, begin = at[at > begin], begin[at > begin]
        ids = self.ids[last[on_path]]
        until = np.cumsum(on_path)[ends] * 4
        packed, until = ids.tobytes(), until.tolist()
        return {w: packed[a:b] for w, a, b, ok in zip(words, [0, *until], until, solved.tolist()) if ok}
