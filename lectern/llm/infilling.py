"""Fill-in-the-middle training texts: the middle of a text moves behind its surroundings.

Cuts are drawn in characters but made in UTF-8 bytes. An index keeps only the characters of
more than one byte: where they lie and how many bytes they have beyond one. A binary search in
it turns a character position into a byte position and back, for all texts of a batch at once;
in texts of plain ASCII both are the same number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")
RESULT = "struct<form:string,n_chars:long,prefix_chars:long,middle_chars:long,output:string>"


class CharacterIndex:
    """Characters and bytes of a stretch of UTF-8, told apart only where they differ."""

    def __init__(self, data: np.ndarray):
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        # Bytes beyond one per character, summed up to before each listed character.
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_char = self.at_byte - self.excess[:-1]

    def chars(self, at: np.ndarray) -> np.ndarray:
        """Character positions of byte positions that lie between characters."""
        return at - self.excess[np.searchsorted(self.at_byte, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """Byte positions of character positions."""
        return at + self.excess[np.searchsorted(self.at_char, at)]


@dataclass(frozen=True)
class Infilling:
    """How texts are rearranged.

    Of 100 texts about ``moved`` get their middle moved, and of 100 of these about
    ``suffix_first`` begin with the suffix. ``seed`` starts the key that all draws are made from.
    """

    seed: str = "1"
    moved: int = 90
    suffix_first: int = 20
    marks: tuple[str, str, str] = MARKS


def moved_batch(texts: pa.Array, draws: np.ndarray, plan: Infilling) -> pa.StructArray:
    """Rearrange a batch; ``draws`` has four whole numbers for each text."""
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    ends = np.cumsum([0, *map(len, raw)])
    index = CharacterIndex(np.frombuffer(b"".join(raw), np.uint8))
    borders = index.chars(ends)
    sizes = np.diff(borders)
    cuts = np.sort(draws[:, :2] % (sizes[:, None] + 1), axis=1)
    at = (index.bytes(borders[:-1, None] + cuts) - ends[:-1, None]).tolist()
    prefix, suffix, middle = (m.encode() for m in plan.marks)
    forms, outputs = [], []
    for text, (a, b), (move, first) in zip(raw, at, (draws[:, 2:] % 100).tolist()):
        if not text or move >= plan.moved or prefix in text or suffix in text or middle in text:
            forms.append("plain")
            outputs.append(text)
        elif first < plan.suffix_first:
            forms.append("spm")
            outputs.append(b"".join((suffix, text[b:], prefix, text[:a], middle, text[a:b])))
        else:
            forms.append("psm")
            outputs.append(b"".join((prefix, text[:a], suffix, text[b:], middle, text[a:b])))
    plain = np.array([f == "plain" for f in forms], dtype=bool)
    return pa.StructArray.from_arrays(
        [pa.array(forms, pa.string()), pa.array(sizes), pa.array(cuts[:, 0], mask=plain),
         pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
        ["form", "n_chars", "prefix_chars", "middle_chars", "output"])


def middle_moved(text: Column, key: Column, plan: Infilling = Infilling()) -> Column:
    """The rearranged text with its form (plain, psm or spm) and the characters cut off.

    The draws depend on ``key`` alone, so a rerun gives the same texts; rows with the same key
    and text give the same result, and a NULL key counts as an empty one. NULL and empty texts,
    and texts that hold a mark, stay plain and have no cuts.
    """
    digest = F.sha2(F.concat(F.lit(plan.seed + ":"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))

    @F.arrow_udf(RESULT)
    def rearrange(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        return moved_batch(texts, np.asarray(drawn.flatten()).reshape(-1, 4), plan)

    return rearrange(text, draws)


def restored(output: Column, form: Column, plan: Infilling = Infilling()) -> Column:
    """The text that ``middle_moved`` rearranged, rebuilt from its output and form."""
    parts = F.split(output, "|".join(re.escape(m) for m in plan.marks))
    before, after = F.get(parts, F.when(form == "spm", 2).otherwise(1)), F.get(parts, F.when(form == "spm", 1).otherwise(2))
    return F.when(form == "plain", output).otherwise(F.concat(before, F.get(parts, F.lit(3)), after))
