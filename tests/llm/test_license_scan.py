"""Held-out wording, wrapped notices, and prose that only mentions licences."""

from __future__ import annotations

import re

from strata.llm.license_scan import UNKNOWN, document_licenses, find_licenses, scan_licenses, train_license_model


def _families(text: str) -> list[str]:
    return [f["license"] for f in scan_licenses(text, train_license_model())]


def test_wording_that_was_not_trained():
    for text, family in {
        "Our code is released under the MIT License": "MIT",
        "Licensed under the GNU General Public License version 2": "GPL",
        "This file is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "The library is licensed under the Apache License, Version 2.0": "Apache",
        "Photos are licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "The text is licensed under CC BY-SA 4.0": "CC-BY-SA",
        "Licensed under the Mozilla Public License 2.0": "MPL",
    }.items():
        assert _families(text) == [family], text


def test_wrapped_notice_is_one_finding():
    text = ("Intro.\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and "
            "associated\ndocumentation files, to deal in the Software without\nrestriction\n\nMore.")
    found = scan_licenses(text, train_license_model())
    assert [f["license"] for f in found] == ["MIT"] and text[found[0]["start"]:found[0]["end"]].startswith("Permission")


def test_all_notices_of_a_long_line_are_found():
    prose = "the river ran past old houses and people walked along it every morning with bread in their hands " * 3
    text = f"{prose}Released under the MIT License. {prose}Licensed under CC BY-NC 4.0. {prose}"
    assert _families(text) == ["MIT", "CC-BY-NC"]
    assert [text[f["start"]:f["end"]] for f in scan_licenses(text, train_license_model())] == [
        "Released under the MIT License", "Licensed under CC BY-NC 4.0"]
    assert _families("Released under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache"]


def test_other_licence_wording_is_unknown_and_prose_is_nothing():
    assert _families("Licensed under the Fictional Widget Licence of 1890.") in ([UNKNOWN], [])
    assert set(_families("She renewed her fishing license in spring.")) <= {UNKNOWN}
    assert _families("Nothing to see here.\n" * 50) == []


def test_notices_of_documents(spark, medium_dir):
    """The tables' documents end some texts with one of four notices."""
    names = {"MIT License": "MIT", "Apache License": "Apache", "GNU General Public": "GPL", "CC BY-NC": "CC-BY-NC"}
    texts = dict(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect())
    for row in document_licenses(spark, medium_dir).collect():
        expected = {family for name, family in names.items() if re.search(name, texts[row.doc_id])}
        assert {f.license for f in row.licenses} == expected, row


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "x " * 50_000 + "\nReleased under the MIT License.", 1)],
                                 "doc_id long, text string, licenses int")
    assert [[f.license for f in r.licenses] for r in find_licenses(docs).collect()] == [[], [], ["MIT"]]
    assert find_licenses(docs.limit(0)).count() == 0
