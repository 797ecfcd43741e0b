"""SentencePiece encoding and decoding by weighted shortest paths.

A model is compiled into one weighted transducer: its normaliser rewrites the text, each
piece is an arc from its characters to its id, and a character without a piece has an arc
to its UTF-8 byte pieces. Composing the transducer with a text gives a graph over the
text's positions. Its shortest path (weights add up, the least sum wins) spells the ids.

For a unigram model an arc weighs minus its piece's score. A BPE model has no such sum:
there every arc is free, and two pieces connect only if merging by score would leave them
side by side. Exactly one path then has a finite weight, and it is the BPE result.

No piece continues past the start of a new word, so the graph falls apart into words.
Each distinct word is solved once and remembered by the worker; the new words of several
texts are solved together.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from lectern.llm.piece_paths import PiecePaths
from lectern.llm.word_memory import WordMemory
from lectern.session import limit_batches

SPACE = "▁"  # stands for a space inside pieces
MOST_BORDERS = 100_000  # remembered pairs of pieces
TOGETHER = 400_000  # characters of texts whose new words are solved together
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE = 2


def _grouped(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in groups of about ``TOGETHER`` characters, or one text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class PieceTransducer:
    """The compiled model. ``encode`` gives ids as packed 32-bit integers."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models with an identity normaliser and leading spaces are supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.bpe = proto.trainer_spec.model_type == BPE
        kinds = [p.type for p in proto.pieces]
        self.texts = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of this model spans several words")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i, k in enumerate(kinds) if k in (CONTROL, UNUSED)}
        self.unknown = kinds.index(UNKNOWN)
        self.longest = max(map(len, self.ids), default=1)
        self.score = {piece: proto.pieces[i].score for piece, i in self.ids.items()}
        self.least = min(self.score.values(), default=0.0) - 10
        self.halves: dict[str, tuple[str, str]] = {}
        if self.bpe:
            self.score = {p: s for p, s in self.score.items() if len(p) == 1 or self._reached(p)}
        self.paths = PiecePaths(self.score, self.halves, self.ids) if self.bpe else None
        # Every beginning of a piece; None where no piece ends.
        self.arcs = {p[:n]: None for p in self.score for n in range(1, len(p))} | self.score
        # Marks that no piece has after a letter, so that they can be cut off a word.
        after = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalpha()}
        self.marks = {p for p in self.ids if len(p) == 1 and not p.isalnum()} - after
        self.lines = not any("\n" in p for p in self.ids)
        # Text of each id; None for what needs its neighbours or has none.
        self.plain = [None if i in self.silent or i == self.unknown or self.byte_of.get(i, 0) > 127 else
                      chr(self.byte_of[i]) if i in self.byte_of else t.replace(SPACE, " ")
                      for i, t in enumerate(self.texts)]
        self.words: WordMemory | None = None
        self.borders: dict[tuple[str, str], bool] = {}

    def __getstate__(self):
        return self.__dict__ | {"words": None, "borders": {}}

    def _reached(self, piece: str) -> bool:
        """Whether merging the piece's own characters ends in the piece; notes the last merge."""
        parts = list(piece)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -math.inf:
                return False
            at = scores.index(best)
            self.halves[piece] = (parts[at], parts[at + 1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces next to each other are what merging by score leaves.

        Merges are undone from the last one back. The pieces would have joined if, at some
        point, the parts at the border had a better merge than the one made instead (or an
        equal one further left).
        """
        limit, ties = -math.inf, False
        while True:
            joined = self.score.get(left + right)
            if joined is not None and (joined > limit or ties and joined == limit):
                return False
            made_left = self.score[left] if len(left) > 1 else math.inf
            made_right = self.score[right] if len(right) > 1 else math.inf
            if made_left == made_right == math.inf:
                return True
            if made_right <= made_left:
                limit, ties, right = made_right, True, self.halves[right][0]
            else:
                limit, ties, left = made_left, False, self.halves[left][1]

    def ends(self, word: str, start: int) -> list[int]:
        """Where arcs from a position lead, nearest first."""
        arcs, found = self.arcs, []
        for end in range(start + 1, len(word) + 1):
            score = arcs.get(word[start:end], False)
            if score is False:  # no piece begins like this; a single character always has an arc
                return found or [start + 1]
            if score is not None:
                found.append(end)
        return found or [start + 1]

    def shortest_path(self, word: str) -> list[str]:
        """Pieces on the path of least weight through one word."""
        return self.only_path(word) if self.bpe else self.lightest_path(word)

    def only_path(self, word: str) -> list[str]:
        """The path of finite weight, longest arcs first. One such path at most leads to each
        position, so a position without a way on is never tried again."""
        size, start, path, closed, borders = len(word), 0, [], set(), self.borders
        if len(borders) > MOST_BORDERS:
            borders.clear()
        open_ = {0: self.ends(word, 0)}
        while start < size:
            options = open_[start]
            while options:
                end = options.pop()
                if end in closed:
                    continue
                piece = word[start:end]
                if path:
                    border = path[-1], piece
                    connected = borders.get(border)
                    if connected is None:
                        connected = borders[border] = self.stay_apart(*border)
                    if not connected:
                        continue
                path.append(piece)
                start = end
                if end < size:
                    open_[end] = self.ends(word, end)
                break
            else:
                closed.add(start)
                start -= len(path.pop())
        return path

    def lightest_path(self, word: str) -> list[str]:
        """The path with the greatest sum of scores."""
        weight, last = [0.0] + [math.inf] * len(word), [""] * (len(word) + 1)
        for start in range(len(word)):
            for end in self.ends(word, start):
                piece = word[start:end]
                total = weight[start] - self.score.get(piece, self.least)
                if total < weight[end]:
                    weight[end], last[end] = total, piece
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _solve(self, word: str) -> bytes:
        if word[-1:] in self.marks and word[-2:-1].isalpha():
            return self.words[word[:-1]] + self.words[word[-1]]
        out = array("i")
        for piece in self.shortest_path(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            else:
                out.append(self.unknown)
        return out.tobytes()

    def split(self, text: str) -> list[str]:
        """The words of a text, spaces included; no piece spans two of them."""
        text = text.replace(SPACE, " ")
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        if "  " in text or not self.prefix or text[0] == " " or text[-1] == " ":
            words = re.findall(" *[^ ]+| +", " " * self.prefix + text)
            return [w.replace(" ", SPACE) for w in words]
        text = SPACE + text.replace(" ", " " + SPACE)
        if self.lines:
            text = text.replace("\n", " \n ")
        return text.split(" ")

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text in turn."""
        if self.words is None:
            self.words = WordMemory(self._solve)
        for some in _grouped(texts):
            self.words.renew()
            split = [self.split(text) for text in some]
            if self.paths:
                self.words.learn(set(chain.from_iterable(split)), self.paths.solve)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; control pieces have none."""
        try:
            text = "".join(map(self.plain.__getitem__, ids))
            return text[1:] if self.prefix and text[:1] == " " else text
        except TypeError:  # an id without a text of its own
            pass
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            elif i not in self.silent:
                out += " ⁇ ".encode() if i == self.unknown else self.texts[i].encode()
        text = out.decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.prefix and text[:1] == " " else text


def load_pieces(spark: SparkSession, model_file: str) -> Broadcast:
    """Compile a model file once and hand it to the executors; its size is the vocabulary's."""
    limit_batches(spark)
    return spark.sparkContext.broadcast(PieceTransducer(Path(model_file).read_bytes()))


def encoded(text: Column, model: Broadcast) -> Column:
    """Ids of the whole text; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = bytearray(), [0]
        for coded in model.value.encode_all(text.as_py() or "" for text in texts):
            ids += coded
            ends.append(len(ids) // 4)
        # The array takes over the buffer: a batch of long texts is held once.
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return encode(text)


def decoded(ids: Column, model: Broadcast) -> Column:
    """The text of an array of ids; NULL counts as no ids."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        ids, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().fill_null(0).to_numpy()).tolist()
        return pa.array([model.value.decode(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())

    return decode(ids)
