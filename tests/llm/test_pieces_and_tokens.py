"""Piece ids against the model's own library; token files as an exact round trip."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectern.llm import pieces, token_files
from lectern.llm.wavelet import WaveletMatrix
from lectern.session import new_workspace

TEXTS = [None, "", " ", "a  b", "   lead", "trail  ", "x\ny\t z", "ﬁ Å 日本😀\0q", "a▁▁b", "Hello, world. It's fine!", "\n\n x \n",
         "don't <|endoftext|> stop", "word " * 5000]


def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def random_texts(vocabulary: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice(vocabulary) if rng.random() < 0.5 else rng.choice(" ab\t\nété▁😀  aaaa") for _ in range(rng.randint(1, 7)))
            for _ in range(count)]


def test_paths_equal_the_library():
    model_file = os.path.join(folder(), "piece_bpe_32k.model")
    with open(model_file, "rb") as file:
        transducer = pieces.PieceTransducer(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in [t or "" for t in TEXTS] + random_texts(list(transducer.ids), 3000):
        ids = np.frombuffer(transducer.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert transducer.decode(ids) == library.decode(ids)


def test_new_words_are_solved_together(monkeypatch):
    model_file = os.path.join(folder(), "piece_bpe_32k.model")
    with open(model_file, "rb") as file:
        transducer = pieces.PieceTransducer(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    alone, search = [], transducer.shortest_path
    monkeypatch.setattr(transducer, "shortest_path", lambda word: alone.append(word) or search(word))
    monkeypatch.setattr(pieces, "TOGETHER", 5000)
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshrdluE,.%é", k=draw.randint(1, 20))) for _ in range(20_000)]
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + ["", "a\n\nb", "long" * 50, "\U00013000x"]
    got = [np.frombuffer(ids, np.int32).tolist() for ids in transducer.encode_all(texts)]
    assert got == [library.encode(text) for text in texts]
    assert {w.lstrip("▁") for w in alone} == {"", "\n", "long" * 50, "\U00013000x"}  # too long, or without pieces


def test_columns_round_trip(spark):
    model = pieces.load_pieces(spark, os.path.join(folder(), "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    ids = docs.withColumn("ids", pieces.encoded(F.col("text"), model))
    for row in ids.withColumn("back", pieces.decoded(F.col("ids"), model)).collect():
        assert row["back"] == (row["text"] or "").replace("▁", " ")


def test_wavelet_matrix_answers_in_place():
    ids = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all()
    assert [matrix[i] for i in range(0, 3000, 61)] == ids[::61].tolist()
    for token in (0, 7, 39, 63, 99):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 1234) == (places < 1234).sum()
        assert [matrix.find(token, n) for n in range(3)] == (places.tolist() + [-1] * 3)[:3]
    assert WaveletMatrix.build(ids[:0], 6).tokens().size == 0


def test_token_files_hold_every_document(spark):
    file = os.path.join(folder(), "byte_bpe_50k.json")
    own = Tokenizer.from_file(file)
    docs = [(i * 7 % 101, t) for i, t in enumerate(TEXTS + random_texts(["the", " word", "é"], 60))]
    path = new_workspace(spark, "test-token-files")
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string"),
                                  token_files.load_tokenizer(spark, file, end_id=0), path)
    got = {r["doc_id"]: r for r in token_files.documents_in_files(spark, path).collect()}
    start = 0
    for doc_id, text in sorted(docs):
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        row = got.pop(doc_id)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not got
