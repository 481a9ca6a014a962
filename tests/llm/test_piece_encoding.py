"""The search against the library's own encoder, all segmentations, and round trips."""

from __future__ import annotations

import math
import os
import random

import pytest

from strata.llm.piece_encoding import SPACE, PieceModel, encode_texts, load_model


@pytest.fixture(scope="module")
def model_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def _texts() -> list[str]:
    chance = random.Random(3)
    parts = ["the", "tion", "er", " ", "  ", "\n", "é", "ß", "語", "🙂", "a", "Q", "12", ",", SPACE, "\t", "ing", "aaaa", "<s>"]
    made = ["".join(chance.choices(parts, k=chance.randrange(1, 60))) for _ in range(400)]
    return [*made, "a" * 5000, "the" * 3000, "x" + "é" * 2000, " ", "", "\x00", "<0x41>"]


def test_ids_equal_those_of_the_library(model_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    model, normalize = load_model(model_path)
    for text in _texts():
        ids = model.encode(normalize(text))
        assert ids == library.encode(text), text[:80]
        # The space mark itself is the one character that decodes to another.
        assert model.decode(ids) == text.replace(SPACE, " ")


def test_unigram_search_finds_the_best_of_all_segmentations():
    pieces = ["<unk>", "a", "b", "ab", "ba", "aba", "bb", "abba", "c"]
    scores = [0, -2.3, -2.1, -3.4, -3.9, -5.05, -4.5, -6.1, -2.7]
    model, chance = PieceModel(pieces, scores, merges=False), random.Random(1)
    best = {"": 0.0}

    def top(text: str) -> float:
        if text not in best:
            best[text] = max(top(text[:-len(p)]) + s for p, s in zip(pieces, scores, strict=True) if text.endswith(p))
        return best[text]

    for length in (1, 5, 40, 1500):
        text = "".join(chance.choices("abc", k=length))
        found = list(model.stream([text[:7], text[7:]]))
        assert "".join(found) == text
        for low in range(0, length, 300):
            top(text[:low])
        assert math.isclose(sum(scores[pieces.index(p)] for p in found), top(text))


def test_pieces_are_released_before_the_text_ends():
    model = PieceModel(["<unk>", "a", "b", "ab"], [0, -1.5, -1.5, -2.5], merges=False)
    taken = 0

    def endless():
        nonlocal taken
        while True:
            taken += 1
            yield "ab" * 100

    pieces = model.stream(endless())
    assert [next(pieces) for _ in range(1000)] == ["ab"] * 1000 and taken < 20


def test_odd_rows(spark, model_path):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "Hé  \n", 5)], "doc_id long, text string, n_ids int")
    found = encode_texts(docs, model_path).collect()
    assert [(r.doc_id, r.n_ids, r.decoded) for r in found] == [(1, 0, ""), (2, 0, ""), (None, len(found[2].ids), "Hé  \n")]
    assert encode_texts(docs.limit(0), model_path).count() == 0
