"""Finding secrets in texts by fixed shapes and by the names that values are assigned to.

Three shapes are always reported: values assigned to a telling name, access key ids, and
long runs of hex digits.  Beyond these, source code and configuration are read as a list
of assignments.  Names stand for the literals they were last given, quoted or not, so a
secret is found although it reaches its telling name through other names, through
references like ``$NAME`` and ``${NAME}``, or is joined from parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from strata.llm.tables import read_table, slices

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

#: Lower-case words that every name matched by ASSIGNED contains.
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: How telling a part of a name is; a literal needs a total of SUSPICIOUS with its own look.
NAME_SCORES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "api_key": 3, "apikey": 3, "private_key": 3,
    "access_key": 3, "token": 2, "credential": 2, "auth": 1, "signing": 1, "license_key": 1,
}
SUSPICIOUS = 4

_NAME = r"[A-Za-z_$][\w$]*+(?:(?:\.|->|::|-)[A-Za-z_$][\w$]*+)*+"
#: Where a name may begin: not within another one, so that no part of it is read twice.
_NAME_START = r"(?<![\w$])(?<![\w$][.-])(?<![\w$]->)(?<![\w$]::)"
_QUOTED = r'"(?:[^"\\\n]|\\.)*"|' + r"'(?:[^'\\\n]|\\.)*'|`[^`]*`"
_OPERAND = rf"(?:{_QUOTED}|(?:[^\s\"'`,;+#(){{}}\[\]<>]++|(?<=\$)\{{\w+\}})+)"
_ASSIGNMENT = re.compile(
    rf"""{_NAME_START}(?P<name>{_NAME})["'\]]*+[ \t]*+(?::=|=>|[:=](?![:=]))[ \t]*(?P<value>{_OPERAND}(?:[ \t]*\+[ \t]*{_OPERAND})*)"""
    rf"""|<(?P<tag>{_NAME})>(?P<inner>[^<>\s]+)</""", re.ASCII)
_PART = re.compile(_OPERAND)
_PLAIN_NAME = re.compile(_NAME, re.ASCII)
_REFERENCE = re.compile(r"\$(?:\{(\w+)\}|([A-Za-z_]\w*))", re.ASCII)
#: No text is longer; values that would be, by doubling themselves again and again, stop growing.
_LONGEST = 1 << 40


@dataclass(eq=False)
class Value:
    """What a name was given: literals, earlier values, and how all of it looks when joined."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    earlier: list[Value] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    length: int = 0
    first: str = ""
    quoted: bool = True
    #: Whether white space or an open reference shows that this is no secret.
    open: bool = False
    reported: bool = False

    def add_literal(self, text: str, begin: int, end: int, quoted: bool) -> None:
        literal = text[begin:end]
        self.spans.append((begin, end))
        self._join(Counter(literal), end - begin, literal[:1], quoted, bool(re.search(r"\s|\$\{", literal)))

    def add_value(self, value: Value) -> None:
        self.earlier.append(value)
        self._join(value.counts, value.length, value.first, value.quoted, value.open)

    def _join(self, counts: Counter, length: int, first: str, quoted: bool, is_open: bool) -> None:
        if self.length + length < _LONGEST:
            self.counts.update(counts)
            self.length += length
        self.first = self.first or first
        self.quoted &= quoted
        self.open |= is_open

    def report(self) -> Iterator[tuple[int, int]]:
        """Spans of all literals, without those of values reported before."""
        waiting = [self]
        while waiting:
            value = waiting.pop()
            if not value.reported:
                value.reported = True
                yield from value.spans
                waiting += value.earlier


def name_score(name: str) -> int:
    """How strongly a name suggests that its value is secret."""
    snake = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower().replace("-", "_")
    return max((score for word, score in NAME_SCORES.items() if word in snake), default=0)


def value_score(value: Value) -> int:
    """How much a value looks like a secret: mixed characters of some length."""
    if value.length < 6 or value.open or value.first in "<%":
        return -9
    characters = "".join(value.counts)
    kinds = sum(bool(re.search(kind, characters)) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    entropy = -sum(n / value.length * math.log2(n / value.length) for n in value.counts.values())
    return int(value.quoted) + (kinds > 1) + (entropy >= 3) - 2 * (not value.quoted and kinds < 2)


def _add_part(value: Value, text: str, begin: int, end: int, constants: dict[str, Value]) -> None:
    """Add one operand of an assignment, with the references in it resolved."""
    mark = text[begin] if text[begin] in "\"'`" else ""
    if mark:
        begin, end = begin + 1, end - 1
    else:
        part = text[begin:end]
        if part in constants:
            value.add_value(constants[part])
            return
        if part == "+" or (_PLAIN_NAME.fullmatch(part) and "." in part):
            return
    if mark != "'":
        for match in _REFERENCE.finditer(text, begin, end):
            name = match[1] or match[2]
            known = constants.get(name) or constants.get("$" + name)
            if known:
                if begin < match.start():
                    value.add_literal(text, begin, match.start(), bool(mark))
                value.add_value(known)
                begin = match.end()
            elif not mark and match.span() == (begin, end):
                # The value comes from elsewhere.
                return
    if begin < end:
        value.add_literal(text, begin, end, bool(mark))


def assigned_literals(text: str) -> set[tuple[int, int]]:
    """Spans of the literals that reach a telling name and look secret."""
    constants: dict[str, Value] = {}
    found: set[tuple[int, int]] = set()
    for match in _ASSIGNMENT.finditer(text):
        name, value = match["tag"] or match["name"], Value()
        if match["tag"]:
            value.add_literal(text, *match.span("inner"), True)
        else:
            for part in _PART.finditer(text, *match.span("value")):
                _add_part(value, text, *part.span(), constants)
        constants[name] = value
        telling = name_score(name)
        if telling and telling + value_score(value) >= SUSPICIOUS:
            found.update(value.report())
    return found


def scan_text(text: str) -> list[tuple[str, int, int]]:
    """All findings as ``(kind, start, end)`` in code points, by start and then kind."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if any(word.replace("_", "") in lower or word in lower or word.replace("_", "-") in lower for word in NAME_SCORES):
        covered = [(begin, end) for begin, _, end in found]
        found += [(begin, 3, end) for begin, end in assigned_literals(text)
                  if not any(a <= begin and end <= b for a, b in covered)]
    return [(KINDS[kind], begin, end) for begin, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``, to every row.

    Positions count code points, the end is exclusive.  A null or empty text has none.
    ``keep`` names the other columns to return, by default all; a column called
    ``secrets`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    span = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())
    schema = docs.select(*kept).schema.add("secrets", ArrayType(span))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = [[{"kind": k, "start": a, "end": b} for k, a, b in scan_text(text)] if text else []
                         for text in part.column("__text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, kind)], names=[*kept, "secrets"])

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document.

    ``base_sha256`` identifies the findings of fixed shape, so that two scans can be
    compared without listing them.
    """
    found = find_secrets(read_table(spark, source_dir, "documents"), keep=["doc_id"])

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
