"""Packings are complete and tight, and ids equal those of the tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from strata.llm import packing
from strata.llm.packing import best_fit, crossover, encode, evolve, pack_documents


@pytest.fixture(scope="module")
def folder() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer(folder, tokenizer):
    chance = random.Random(1)
    parts = ["the", "It's", " ", "  ", "\n", "\n\n", "\t", "é", " ", "　", " ", "語", "42", "!?", "<|endoftext|>", "\x1c", "\x85"]
    for _ in range(600):
        text = "".join(chance.choices(parts, k=chance.randrange(0, 30)))
        assert encode(text, folder) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_complete_and_tight(spark, folder, tokenizer):
    chance = random.Random(2)
    texts = ["word " * chance.choice([1, 5, chance.randrange(900), chance.randrange(1500), 2047, 2048, 7000]) for _ in range(150)] + [None, "", "x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(docs).collect()
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    sequences: dict = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_no_documents(spark, folder):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_pieces_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 50)
    pieces = spark.createDataFrame([(None, 700)] * 400, "id long, length long").checkpoint()
    shards = [r.sequence_id >> 32 for r in packing.pack_pieces(pieces).collect()]
    assert len(shards) == 400 and max(shards.count(s) for s in set(shards)) < 120


def test_crossover_keeps_every_piece_once():
    chance = random.Random(3)
    lengths = [chance.randrange(1, 900) for _ in range(400)]
    one, two = (best_fit(chance.sample(range(400), 400), lengths, 1000) for _ in range(2))
    child = crossover(one, two, lengths, 1000, chance)
    assert sorted(i for own in child for i in own) == list(range(400))
    assert all(sum(lengths[i] for i in own) <= 1000 for own in child)


def test_evolution_improves_on_best_fit():
    """Triples that fill a sequence exactly are hard for best fit alone."""
    chance = random.Random(4)
    lengths = []
    for _ in range(60):
        a, b = chance.randrange(260, 380), chance.randrange(260, 360)
        lengths += [a, b, 1000 - a - b]
    start = best_fit(sorted(range(180), key=lengths.__getitem__, reverse=True), lengths, 1000)
    assert 60 <= len(evolve(lengths, 1000, [], seed=1, generations=200)) <= len(start)
