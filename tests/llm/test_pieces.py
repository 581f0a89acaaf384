"""Pieces joined from single words against the library's own encoding of whole texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from orderlens.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    """Invented texts with runs of blanks, marker characters, controls, marks of the vocabulary and long words."""
    rng = random.Random(8)
    parts = ["the", "house", "Straße", "語", "  ", " ", "\n", "\t", "▁", "▁▁", "\x00", "<s>", "</s>", "<unk>", "<0x0A>", "é", "\r", "{", "🙂", "‍", "é", "1234", ";"]
    texts = [None, "", " ", "  ", "▁", "a", " a ", "x" * 3000, " " * 400, "語" * 500]
    return texts + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(800)]


def test_equals_the_library(spark, model_file):
    texts = made_up_texts()
    library = SentencePieceProcessor(model_file=model_file)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = pieces.encode(docs, model_file, decode=True).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == (library.decode(ids) if ids else "")


def test_a_full_table_starts_anew(model_file, monkeypatch):
    monkeypatch.setattr(pieces, "MOST_KEPT", 3)
    table = pieces.WordTable(pieces.processor(open(model_file, "rb").read()))
    for text in ("one two three four five", "five four  six", "one " * 9):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ids, borders = table.encode(np.array([0, 0, len(data), len(data)]), data)
        assert ids.tolist() == table.model.encode(text) and borders.tolist() == [0, 0, len(ids), len(ids)]


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.round_trip_report(docs, model_file).collect() == []
