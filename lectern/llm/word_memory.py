"""Remember the results of frequent words within a bound."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import batched


class WordMemory(dict):
    """A dictionary that works out missing words.

    After ``most`` new words, ``renew`` sets the held ones aside; those used again are taken
    back, the others are forgotten with the next renewal.
    """

    def __init__(self, solve: Callable[[str], bytes], most: int = 300_000):
        super().__init__()
        self.solve, self.most, self.older = solve, most, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.solve(word)
        self[word] = found
        return found

    def learn(self, words: Iterable[str], solve: Callable[[Sequence[str]], dict[str, bytes]]) -> None:
        """Work out the new ones of ``words`` together; what ``solve`` leaves out is worked out when asked for."""
        found = {}
        for some in batched((w for w in words if w not in self and w not in self.older), 20_000):
            found.update(solve(some))
        self.update(found)

    def renew(self) -> None:
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
