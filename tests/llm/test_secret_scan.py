"""Fixed shapes, and secrets that reach a telling name through others."""

from __future__ import annotations

import hashlib
import time

from strata.llm.secret_scan import document_secrets, find_secrets, scan_text

#: Invented code and settings; none of these credentials is real.
CODE = '''
db = connect(host="db.local", password="hunter2!x")
base = "q9Zr-77-"
rest = 'Lk20x$'
DB_PASSWORD = base + rest
copy = DB_PASSWORD
settings["clientSecret"] = copy
<apiKey>Zx81-Qw==9</apiKey>
authToken: 'see the manual'
title = "A token of thanks"
the key: value of it
'''


def _texts(text: str, kind: str) -> list[str]:
    return [text[a:b] for k, a, b in scan_text(text) if k == kind]


def test_literals_are_followed_to_their_names():
    literals = _texts(CODE, "literal")
    assert {"q9Zr-77-", "Lk20x$", "Zx81-Qw==9"} <= set(literals)
    assert not {"db.local", "see the manual", "A token of thanks", "value"} & set(literals)


def test_unquoted_values_and_references_are_followed():
    # Invented settings; none of these credentials is real.
    assert _texts('DB_KEY="q9Zr77Lk20x"\nPASSWORD=$DB_KEY\n', "literal") == ["q9Zr77Lk20x"]
    assert _texts("base=q9Zr77Lk20x\ndb_password: ${base}\n", "literal") == ["q9Zr77Lk20x"]
    assert _texts('a: Lk20\nPASSWORD="${a}-x9$a"', "literal") == ["Lk20", "-x9"]
    assert _texts("PASSWORD=$DB_KEY2\nSECRET=${DB_KEY2}", "literal") == []


def test_all_parts_of_a_long_joined_key_are_found():
    # Invented key in a hundred parts; doubling it over and over takes no longer.
    parts = [f"k{n:02}Z" for n in range(100)]
    code = "".join(f'v{n} = "{part}"\n' for n, part in enumerate(parts)) + "key = " + " + ".join(f"v{n}" for n in range(100))
    assert _texts(code + "\nkey = key + key" * 500 + "\npassword = key", "literal") == parts


def test_fixed_shapes_at_their_edges():
    text = "é TOKEN' : \"abc12 token=abc123 api_key=  x Api_Key=zzzzzz AKIA" + "A" * 15 + " AKIA" + "B" * 16 + " " + "0a" * 12 + "g" + "f" * 23
    assert _texts(text, "assign") == ["token=abc123", "Api_Key=zzzzzz"]
    assert _texts(text, "access") == ["AKIA" + "B" * 16]
    assert _texts(text, "hex") == ["0a" * 12]


def test_prose_has_no_secrets():
    assert scan_text("The secret: be kind. Passwords matter; a token of thanks = joy. Author: Ann") == []


def test_digest_covers_the_listed_spans(spark, small_dir):
    for row in document_secrets(spark, small_dir).collect():
        base = [s for s in row.spans.split(",") if s and not s.startswith("literal")]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "x" * 200_000 + "token=abcdef")], "doc_id long, text string")
    assert [[tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()] == [[], [], [("assign", 200_000, 200_012)]]
    assert find_secrets(docs.limit(0)).count() == 0


def test_very_long_words_take_seconds():
    start = time.perf_counter()
    for word in ("deadbeef" * 125_000, "a.b-" * 250_000, "'" * 1_000_000, "token" * 200_000):
        scan_text("author token " + word)
    assert time.perf_counter() - start < 30
