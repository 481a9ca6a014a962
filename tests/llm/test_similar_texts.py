"""The text join against a comparison of all pairs, and its odd rows."""

from __future__ import annotations

import random

import pytest

from strata.llm.components import connected_components
from strata.llm.similar_texts import choose_bands, join_similar_texts


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows: list[tuple]) -> dict:
    sets = {i: _shingles(t) for i, t in rows}
    linked = {i: {j for j in sets if j != i and sets[i] and sets[j]
                  and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8} for i in sets}
    out = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo += [k for k in linked[todo.pop()] if k not in seen and not seen.add(k)]
        out[i] = (len(linked[i]), min(seen), min(seen) == i)
    return out


def _made_up_texts() -> list[tuple]:
    """Invented texts: plain ones, exact copies, and chains of ever more edited copies."""
    chance = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows, at = [], 0
    for length in (3, 40, 90, 200, 700):
        for _ in range(6):
            text = [chance.choice(words) for _ in range(length)]
            for copy in range(8):
                rows.append((at, " ".join(text).upper() if copy == 3 else "\n".join(text)))
                at += 1
                if copy > 2:
                    text[chance.randrange(length)] = f"edit{at}"
    return rows + [(9001, None), (9002, ""), (9003, " \t\n"), (9004, "one"), (9005, "ONE"), (9006, "é " * 9)]


def test_join_finds_the_links_of_all_pairs(spark):
    rows = _made_up_texts()
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, n_links int")
    found = {r.doc_id: (r.n_links, r.component_id, r.kept) for r in join_similar_texts(docs).collect()}
    assert found == _expected(rows)


def test_large_group_of_near_copies_is_compared_in_blocks(spark):
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join([*base[:150], f"only{i}", *base[150:]])) for i in range(600)]
    found = join_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(599, 0)} and len(found) == 600


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert join_similar_texts(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], schema)
    assert [(r.doc_id, r.n_links, r.kept) for r in join_similar_texts(twice).collect()] == [(1, 1, True)] * 2


def test_choose_bands_reaches_the_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (1.0, 0.99)):
        bands, rows = choose_bands(similarity, recall)
        assert bands * rows <= 128 and 1 - (1 - similarity ** rows) ** bands >= recall
    with pytest.raises(ValueError):
        choose_bands(0.01, 0.999)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(70, 99), (4, 4), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 5 for i in range(5, 61)}, 70: 70, 99: 70}
