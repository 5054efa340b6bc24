"""Piece ids against the SentencePiece library, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from hourcast.llm.pieces import PieceEncoder, PieceModel, decode_pieces, encode_pieces

TEXTS = [
    "",
    " ",
    "One  two\n\n three\t\tfour   ",
    "▁space sign▁▁s",
    "été naïve 中文 😀 \u0000 ￿ ẞ",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa bbbb ====================",
    "x" * 3000,
    "".join(chr(0x4E00 + i * i % 5000) for i in range(300_000)),
    "many different words in a very long text " * 20000,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


def test_words_as_in_the_library(model, library):
    rng = random.Random(5)
    letters = "aaabcdeeefghiiilmnnooprssttuvéö'=-0123456789中я"
    pieces = [library.id_to_piece(i).replace("▁", "") for i in range(259, 8000)]
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 20))) for _ in range(20_000)]
    words += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(40_000)]
    words = sorted({w for w in words if w})
    raw = [("▁" + w).encode() for w in words]
    ends = np.cumsum([len(x) for x in raw])
    ids, size = PieceEncoder(model)(np.frombuffer(b"".join(raw), np.uint8), ends - [len(x) for x in raw], ends)
    got = [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])]
    wrong = [(w, a, b) for w, a, b in zip(words, got, library.encode(words), strict=True) if a != b]
    assert not wrong, (len(wrong), wrong[:5])


def test_texts_as_in_the_library_and_back(spark, model, library):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, TEXTS[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(2)
    encoded = encode_pieces(docs, model)
    assert encoded.columns == ["doc_id", "text", "decoded", "piece_ids"]
    for row in [*decode_pieces(encoded, model).collect(), *encode_pieces(docs, model, decoded=True).collect()]:
        if row.text is None:
            assert row.piece_ids is None and row.decoded is None
        else:
            assert row.piece_ids == library.encode(row.text)
            assert row.decoded == row.text.replace("▁", " ")


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "text string")
    assert decode_pieces(encode_pieces(docs, model), model).count() == 0
