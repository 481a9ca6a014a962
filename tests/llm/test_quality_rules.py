"""Quality rules: counts equal to a plain computation, and verdicts on labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from strata.llm import quality_rules as qr

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {at + shift for at, w in enumerate(windows) if often[w] > 1 for shift in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:at] for at, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_equal_plain_computation(spark, small_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    texts += ["", "\n\n \n", "a b c a b c", "a a a", "a a a a", "x\x01y\x1f z", "one\none\r\none\n one", "é é \U0001f600 #|",
              "w " * 5000]
    assert [qr.text_counts(t) for t in texts] == [plain_counts(t) for t in texts]


def test_labelled_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0")
    kept = {(r.quality, r.kept): r["count"] for r in qr.document_quality(spark, folder).where("NOT base_failed")
            .join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert kept[1, True] > 0.98 * (kept[1, True] + kept.get((1, False), 0))
    assert kept[0, False] > 0.95 * (kept[0, False] + kept.get((0, True), 0))


def test_odd_rows(spark):
    """Null and empty texts fail; without labels everything else that passes the rules stays."""
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, good, 0), (3, good, 0), (None, good, 0), (4, "same " * 900, 0)],
                                 "doc_id long, text string, kept int")
    model = qr.fit_quality(docs, spark.createDataFrame([], LABELS))
    assert model.threshold is None
    rows = qr.judge_documents(docs, model).collect()
    assert Counter((r.doc_id, r.base_failed, r.kept) for r in rows) == {
        (1, True, False): 1, (2, True, False): 1, (3, False, True): 2, (None, False, True): 1, (4, True, False): 1}
    odd = spark.createDataFrame([(3, 1, None), (3, None, 1), (None, 0, 0), (9, 0, 0)], LABELS)
    assert qr.judge_documents(docs.limit(0), qr.fit_quality(docs, odd)).count() == 0


def test_threshold_separates_best():
    assert qr.best_threshold({5: 10, 7: 10}, {1: 4, 2: 4}) == 5
    assert qr.best_threshold({1: 1, 5: 9}, {1: 9, 5: 1}) == 5
    assert qr.best_threshold({}, {1: 3}) is None
