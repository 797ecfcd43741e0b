"""Token files: documents as token ids in order of their id, stored as wavelet matrices.

Documents are tokenised, brought into id order by ranges, and packed into shards of about
``SHARD`` tokens. A shard is one row of a Parquet file: the bit-planes with their ranks, and
where each document ends. Tokens, counts and occurrences are read from the planes as they
are. Spark writes and commits the files, so lost tasks leave nothing behind.
"""

from __future__ import annotations

import re
import zlib
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm.frames import with_range_bucket
from lectern.session import limit_batches
from lectern.llm.wavelet import WaveletMatrix
from lectern.llm.word_memory import WordMemory

SHARD = 1 << 17
SHARDS = ("range int, before long, width int, doc_ids array<long>, ends array<long>, planes binary, ranks binary, "
          "zeros array<long>")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the other bytes in order for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextTokenizer:
    """Whole texts to packed ids, by a tokenizer file.

    A byte-level BPE never joins anything across the start of a word, so its words are encoded
    once and remembered. Texts with runs of white space, and tokenizers of other kinds, are
    encoded in one piece.
    """

    def __init__(self, definition: str, end_id: int | None):
        self.definition, self.end_id = definition, end_id
        self.tokenizer = Tokenizer.from_str(definition)
        # Strings such as an end-of-text mark have an id of their own wherever they stand.
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marked = re.compile("|".join(map(re.escape, marks)) if marks else "(?!)")
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.kind, self.code = (np.uint16, "H") if self.width <= 16 else (np.uint32, "I")
        self.by_word = bool(re.search(r'"pre_tokenizer":\s*{\s*"type":\s*"ByteLevel",\s*"add_prefix_space":\s*false', definition)
                            and re.search(r'"normalizer":\s*null', definition))
        self.words = WordMemory(self._word)

    def __reduce__(self):
        return TextTokenizer, (self.definition, self.end_id)

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            return self.words[word[:-1]] + self.words[word[-1]]
        if word[word[:1] == " ":].isalpha():  # letters alone are never split before the merges
            if word.isascii():  # apart from the space before it, such a word is written in its own letters
                letters = self.letters[32] + word[1:] if word[0] == " " else word
            else:
                letters = word.encode().decode("latin-1").translate(self.letters)
            return self._pack([t.id for t in self.model.tokenize(letters)])
        return self._whole(word) if word else b""

    def encode(self, text: str) -> bytes:
        end = b"" if self.end_id is None else self._pack([self.end_id])
        if not self.by_word or "\0" in text or re.search(r"\s\s", text) or self.marked.search(text):
            return self._whole(text) + end
        self.words.renew()
        words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.words.__getitem__, words)) + end


def load_tokenizer(spark: SparkSession, tokenizer_file: str, end_id: int | None = None) -> Broadcast:
    """Hand a tokenizer file to the executors; ``end_id`` is appended to each document."""
    limit_batches(spark)
    return spark.sparkContext.broadcast(TextTokenizer(Path(tokenizer_file).read_text(), end_id))


def write_token_files(docs: DataFrame, tokenizer: Broadcast, path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the token files of ``docs`` to a new folder. NULL texts count as empty; NULL ids come
    first, and repeated ids follow each other."""
    spark = docs.sparkSession
    width, kind = tokenizer.value.width, tokenizer.value.kind

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([tokenizer.value.encode(t or "") for t in texts.to_pylist()], pa.binary())

    def pack(batches):
        held: list[tuple[int | None, bytes]] = []
        place, before, size = None, 0, 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids for _, ids in held), kind), width)
            ends = np.cumsum([len(ids) // kind().itemsize for _, ids in held])
            values = (place, before, width, [i for i, _ in held], ends, matrix.planes.tobytes(), matrix.ranks.tobytes(), matrix.zeros)
            types = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(),
                     pa.list_(pa.int64()))
            names = [field.split()[0] for field in SHARDS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for own, doc, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if held and (own != place or size >= SHARD):
                    yield shard()
                    before, held, size = before + size, [], 0
                if own != place:
                    place, before = own, 0
                held.append((doc, ids))
                size += len(ids) // kind().itemsize
        if held:
            yield shard()

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_range_bucket(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id", "range",
                               4 * partitions)
    coded = ranged.select("range", "id", encode("text").alias("ids"))
    (coded.repartition(partitions, "range").sortWithinPartitions("range", "id", "ids").mapInArrow(pack, SHARDS)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a folder, one row each; ``shard_matrix`` opens a row."""
    return spark.read.schema(SHARDS).parquet(path)


def shard_matrix(row) -> WaveletMatrix:
    """The wavelet matrix of a shard's row (a Row or a dictionary)."""
    planes = np.frombuffer(row["planes"], np.uint8).reshape(row["width"], -1)
    ranks = np.frombuffer(row["ranks"], "<u4").reshape(row["width"], -1)
    return WaveletMatrix(row["ends"][-1], planes, ranks, np.array(row["zeros"]))


def documents_in_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files: ``start``
    counts the ids of all documents before it; the CRC is over little-endian 32-bit ids."""
    shards = read_token_files(spark, path)

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = shard_matrix(row).tokens().astype("<u4"), np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["range"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["before"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["range", "doc_id", "place", "n_tokens", "ids_crc32"])

    docs = shards.mapInArrow(unpack, "range int, doc_id long, place long, n_tokens long, ids_crc32 long")
    # One row per range; their number is fixed when the files are written.
    sums = shards.groupBy("range").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    first = sums.select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return docs.join(first, "range").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
