"""Surrogates keep format, gender and script, and tell entities apart as the originals did."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from strata.llm.private_data import assign_surrogates, replace_private

KEY = "key made up for the test"

#: Invented people, numbers and addresses.
TEXTS = [
    "Write to Ann.Lee7@mail3.example.com or call +1 (017) 555-7713.",
    "ann.lee7@mail3.example.com again; phone (017) 555-7713, card 4111 1111 1111 1111.",
    "Card 4111111111111111 from 10.20.30.255, SSN 123-45-6789.",
    "Mrs. Anna Smith met Mr. John Brown. Mrs. Smith left; Mr. Brown and Herr Müller stayed.",
    "Господин Иванов и г-жа Анна Петрова.",
    "IBAN DE89 3704 0044 0532 0130 00 is due.",
    "Version 1.2.3, in 2024, 12:30, 3.14159, pages 100-200, MIT License 2.0. Price 1,234,567.",
    "", None, "x" * 3000 + " a@b.io " + "y" * 3000,
]


def _replaced(spark, texts: list) -> list:
    docs = spark.createDataFrame(list(enumerate(texts)), "n_private int, text string")
    return [r.text for r in replace_private(docs.withColumn("row", F.col("n_private")), KEY).orderBy("row").collect()]


def test_surrogates_are_consistent_and_keep_the_format(spark):
    new = _replaced(spark, TEXTS)
    email = r"[a-z]{3}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com"
    first = re.fullmatch(rf"Write to ({email}) or call \+1 (\(\d{{3}}\) \d{{3}}-\d{{4}})\.", new[0])
    second = re.fullmatch(rf"({email}) again; phone (\(\d{{3}}\) \d{{3}}-\d{{4}}), card ([\d ]{{19}})\.", new[1])
    assert first and second and first.groups() == second.groups()[:2]
    assert "7713" not in new[0] and "lee7" not in new[0].lower()
    third = re.fullmatch(r"Card (\d{16}) from (\d+\.){3}\d+, SSN \d{3}-\d\d-\d{4}\.", new[2])
    assert third and third[1] == second[3].replace(" ", "") != "4111111111111111"
    assert re.fullmatch(r"IBAN DE\d\d( \d{4}){4} \d\d is due\.", new[5]) and new[5] != TEXTS[5]
    assert new[6:9] == TEXTS[6:9]
    assert re.fullmatch("x{3000} [a-z]@[a-z].io y{3000}", new[9])


def test_names_keep_gender_script_and_identity(spark):
    new = _replaced(spark, TEXTS)
    names = re.fullmatch(r"Mrs\. (\w+na) (\w+) met Mr\. (\w+r) (\w+)\. Mrs\. (\w+) left; Mr\. (\w+) and Herr (\w+) stayed\.", new[3])
    assert names and names[2] == names[5] and names[4] == names[6] and len({names[2], names[4], names[7]}) == 3
    assert re.fullmatch(r"Господин [А-Я][а-я]+ и г-жа [А-Я][а-я]+на [А-Я][а-я]+\.", new[4])
    assert not re.search("Smith|Brown|Müller|Иванов|Петрова", " ".join(new[3:5]))


def test_names_are_also_replaced_without_a_title(spark):
    # Invented people.
    new = _replaced(spark, ["Anna Smith came. Mrs. Anna Smith's dog barked; Smith said: SMITH, Anna! A blacksmith and a smith.",
                            "Smith is nobody here, call +1 (017) 555-7713."])
    found = re.fullmatch(r"(\w+) (\w+) came\. Mrs\. (\w+) (\w+)'s dog barked; (\w+) said: (\w+), (\w+)! A blacksmith and a smith\.", new[0])
    assert found and found[1] == found[3] == found[7] != "Anna" and found[2] == found[4] == found[5] != "Smith"
    assert found[6] == found[2].upper() and new[1].startswith("Smith is nobody")


def test_one_person_has_one_surrogate(spark):
    # Invented people.
    new = _replaced(spark, ["Miss Anna Smith came. Miss Anna left with Dr. Anna Smith.", "Dr. John Brown and Prof. Brown met Frau Dr. Weber.",
                            "Mr. Will Young is late. Will you come? Will came.", "Mr. Anna spoke to Mrs. Anna Lee."])
    first = re.fullmatch(r"Miss (\w+na) (\w+) came\. Miss (\w+) left with Dr\. (\w+) (\w+)\.", new[0])
    assert first and first[1] == first[3] == first[4] != "Anna" and first[2] == first[5] != "Smith"
    second = re.fullmatch(r"Dr\. (\w+) (\w+) and Prof\. (\w+) met Frau Dr\. (\w+)\.", new[1])
    assert second and second[2] == second[3] and not {"John", "Brown", "Weber"} & set(second.groups())
    third = re.fullmatch(r"Mr\. (\w+) (\w+) is late\. Will you come\? (\w+) came\.", new[2])
    assert third and third[1] == third[3] != "Will"
    fourth = re.fullmatch(r"Mr\. (\w+) spoke to Mrs\. (\w+na) (\w+)\.", new[3])
    assert fourth and fourth[1] != fourth[2]


def test_repeated_rows_are_treated_alike(spark):
    # An invented address.
    new = _replaced(spark, ["Ask zoe@mail.example.com."] * 5 + [None] * 2)
    assert len(set(new[:5])) == 1 and "zoe" not in new[0] and new[5:] == [None, None]


def test_colliding_surrogates_are_drawn_again(spark):
    # Nearly a tenth of all three-digit numbers, so first draws collide.
    rows = [("number", f"{k:03}") for k in range(0, 1000, 11)]
    found = assign_surrogates(spark.createDataFrame(rows, "kind string, entity string"), KEY).collect()
    new = {r.surrogate for r in found}
    assert len(new) == len(found) == len(rows) and not new & {e for _, e in rows}


def test_full_and_fixed_shapes_get_longer_surrogates(spark):
    # Made-up entities: every two-digit number, and an address without letters or digits to vary.
    rows = [("number", f"{k:02}") for k in range(100)] + [("email", "%@-.png")]
    found = assign_surrogates(spark.createDataFrame(rows, "kind string, entity string"), KEY).collect()
    new = {(r.kind, r.surrogate) for r in found}
    assert len(new) == len(found) == len(rows) and not new & set(rows)


def test_surrogates_longer_than_the_entity_are_written_whole(spark):
    # Invented addresses: all that one letter and one digit allow.
    texts = [f"{a}@{k}.io" for a in "abcdefghijklmnopqrstuvwxyz" for k in range(10)]
    new = _replaced(spark, texts)
    assert len(set(new)) == len(texts) and not set(new) & set(texts)
    assert _replaced(spark, ["see %@-.png", "+1 2345 items"]) == ["see %@-.png", "+1 2345 items"]


def test_plan_has_no_python_and_accepts_no_rows(spark):
    docs = spark.createDataFrame([], "text string, other int")
    out = replace_private(docs, KEY)
    assert out.count() == 0 and out.columns == ["text", "other", "n_private"]
    assert "Python" not in out._jdf.queryExecution().toString()
