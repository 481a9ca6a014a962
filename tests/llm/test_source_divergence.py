"""Vocabulary comparison of sources: equal to its SQL, and defined on odd rows."""

from __future__ import annotations

import duckdb
import pytest

from strata.llm import source_divergence as sd

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def by_sql(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.sql(sd.SOURCE_VOCABULARIES_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    got = sorted(tuple(r) for r in sd.source_vocabularies(spark, f"{data_root}/{folder}").collect())
    assert got and got == by_sql(f"{data_root}/{folder}/documents.parquet")


def test_odd_texts_and_small_blocks_equal_sql(spark, tmp_path, monkeypatch):
    """Null columns, empty and long texts, repeated rows, and terms reached through several chunks."""
    monkeypatch.setattr(sd, "BLOCK_BYTES", 500)
    monkeypatch.setattr(sd, "TILE", 4)
    rows = [(None, None, None, None, None), (1, "", "en", "quiet", 0), (2, "42 .. !", "en", "quiet", 7)]
    for i in range(40):
        rows += [(i, "Word, word word/word (WORD) É é é x\x01y \U0001f600 \n\t end", "en", f"s{i % 3}", 1),
                 (i, f"mot mot {'le ' * (i % 5)}", "fr", None, 1), (7, "word twice", "en", "s1", 1)]
    rows.append((99, "word other " * 60_000, "en", "s2", 1))
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    clashing = docs.selectExpr("*", "'a' AS term", "1 AS block", "2 AS rank")
    got = sorted(tuple(r) for r in sd.compare_vocabularies(clashing).collect())
    assert got == by_sql(f"{tmp_path}/documents.parquet/*.parquet")
    assert {r[3] for r in got if r[2] == "term"} >= {"word", "twice"}


def test_no_documents_and_no_frequent_terms(spark):
    assert sd.compare_vocabularies(spark.createDataFrame([], COLUMNS)).count() == 0
    docs = spark.createDataFrame([(1, "rare", "en", "a", 4), (2, "words", "en", "b", 5)], COLUMNS)
    assert sorted(tuple(r) for r in sd.compare_vocabularies(docs).collect()) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
