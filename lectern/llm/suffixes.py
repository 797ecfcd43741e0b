"""Suffix arrays of byte strings and the passages that repeat in them, in numpy.

Suffixes are sorted by their first eight bytes, then by refinement after Larsson and Sadakane:
suffixes not yet told apart are sorted by the place of what follows, which doubles the length
compared each time, while suffixes with a place of their own are left alone. Common prefixes of
neighbours follow Kasai's observation that a suffix shares at most one byte less with its
neighbour than the suffix one byte before it; only where that isn't exact are bytes compared.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(2 * WORD, np.uint8)])
    words = np.empty(len(data), np.uint64)
    for offset in range(min(WORD, len(data))):
        size = (len(data) - offset + WORD - 1) // WORD
        words[offset::WORD] = np.frombuffer(padded, ">u8", size, offset)
    return words


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order. The last byte must occur nowhere but at ends
    of pieces, as no suffix may be the beginning of another followed by zero bytes."""
    size = len(data)
    order = np.argsort(words)
    ordered = words[order]
    changes = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.empty(size, np.int64)
    slots, reach = np.arange(size), WORD
    at = order
    while True:
        # A group's place is its first slot; only groups of several suffixes go on.
        place[at] = np.maximum.accumulate(np.where(changes, slots, 0))
        several = ~(changes & np.concatenate([changes[1:], [True]]))
        slots, at = slots[several], at[several]
        if not len(slots):
            return order
        after = at + reach
        follows = np.where(after < size, place[np.minimum(after, size - 1)] + 1, 0)
        keys = place[at] * (size + 1) + follows
        by_key = np.argsort(keys)
        at, keys = at[by_key], keys[by_key]
        order[slots] = at
        changes = np.concatenate([[True], keys[1:] != keys[:-1]])
        reach *= 2


def common_prefixes(data: np.ndarray, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the suffix sorted right before its own, and how many bytes both share."""
    size = len(data)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    inside = before[1:] > 0
    counted = np.concatenate([[True], ~inside | (data[:-1] != data[before[1:] - 1])])
    start = np.flatnonzero(counted)
    shared = np.zeros(len(start), np.int64)
    open_ = np.flatnonzero(before[start] >= 0)
    while len(open_):
        a, b = start[open_] + shared[open_], before[start[open_]] + shared[open_]
        within = (a < size) & (b < size)
        open_, a, b = open_[within], a[within], b[within]
        differing = words[a] ^ words[b]
        same = differing == 0
        # Equal leading bytes of two different words.
        for byte in range(1, WORD):
            shared[open_] += ~same & (differing >> np.uint64(64 - 8 * byte) == 0)
        open_ = open_[same]
        shared[open_] += WORD
    # The zeros after the end are no part of a suffix.
    shared = np.minimum(shared, size - np.maximum(start, before[start]))
    last = np.maximum.accumulate(np.where(counted, np.arange(size), 0))
    reached = np.zeros(size, np.int64)
    reached[start] = start + shared
    return before, reached[last] - np.arange(size)


def repeated_starts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes start that start elsewhere too, and where the first of
    each different string starts in sorted order."""
    words = leading_words(data)
    before, shared = common_prefixes(data, words, suffix_array(data, words))
    again = shared >= length
    repeated = again.copy()
    repeated[before[again]] = True
    return repeated, ~again
