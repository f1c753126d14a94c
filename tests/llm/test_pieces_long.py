"""Texts without spaces against the sentencepiece library."""

import random
import time

import sentencepiece

from tenderlens.llm import pieces
from tenderlens.llm.queries import piece_model


def test_words_without_end(monkeypatch):
    model, draw = piece_model(), random.Random(6)
    vocabulary = pieces.load_vocabulary(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = lambda text: pieces.encode_words(vocabulary, pieces.split_words(text, vocabulary.prefix))[0].tolist()
    han = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(4_000))
    latin = "".join(draw.choices("etaoinshrdlu", k=4_000))
    texts = [han, latin, han[:50] + latin[:70] + " " + latin[:3] + " " + han[:9], "a" * 900, "😀x" * 90, latin[:25], "the" * 300 + "\n\n" + "x"]
    assert [ids(text) for text in texts] == [library.encode(text) for text in texts]
    monkeypatch.setattr(pieces, "PLACES", 20)  # many stretches for one word
    assert [ids(text) for text in texts[1:]] == [library.encode(text) for text in texts[1:]]
    monkeypatch.undo()
    began = time.process_time()
    ids(han)
    assert time.process_time() - began < 0.5
