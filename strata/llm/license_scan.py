"""Finding licence notices with a trained classifier of short spans.

Around every telling word, the words that read like a known notice are cut out.  A logistic
regression over sparse word n-grams names the licence family of such a span.
Its probabilities are calibrated on altered paragraphs that it was not fitted to, and a
class of its own stands for wording that grants no known licence.  A prediction counts
only if the span also shares enough n-grams with a known text of that family.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from strata.llm.license_texts import LICENSE_TEXTS, OTHER_TEXTS
from strata.llm.tables import read_table, slices

UNKNOWN = "unknown"
#: A paragraph without any of these says nothing about a licence.
CUES = ("licen", "permission", "redistribut", "warrant", "copyright", "public domain", "all rights reserved")
LEAST_PROBABILITY = 0.5
#: The same for a span cut to fit a known text; most licences share phrases like "licensed under the".
LEAST_SPAN_PROBABILITY = 0.8
#: Share of a notice's n-grams that must occur in one known text of the family.
LEAST_OVERLAP = 0.5
#: The same for wording that may grant a licence nobody here knows.
LEAST_UNKNOWN_OVERLAP = 0.2
#: Foreign words in a row that a notice may contain.
MOST_FOREIGN = 2
#: Words looked at on either side of a cue that belongs to no known notice.
CUE_WORDS = 8
ALTERED_COPIES = 40

_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_PARAGRAPH = re.compile(r"[^\n]+(?:\n[^\n]+)*")


def ngrams(words: list[str]) -> set[str]:
    """Runs of one to three words."""
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class LicenseModel:
    """Weights of each n-gram for each class, and the calibrating temperature."""

    classes: list[str]
    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    texts: dict[str, list[set[str]]]

    def classify(self, words: list[str]) -> tuple[str, float, float]:
        """Family, its probability, and the overlap with the closest text of that family."""
        grams = ngrams(words)
        chances = _chances(self._scores(grams)[None] / self.temperature)[0]
        best = int(chances.argmax())
        family = self.classes[best]
        overlaps = {f: max(len(grams & text) / len(grams) for text in texts) for f, texts in self.texts.items()}
        overlap = overlaps.get(family, 0.0)
        if family == UNKNOWN or chances[best] < LEAST_PROBABILITY or overlap < LEAST_OVERLAP:
            return UNKNOWN, float(chances[best]), max(overlaps.values())
        return family, float(chances[best]), overlap

    def _scores(self, grams: set[str]) -> np.ndarray:
        at = [self.index[g] for g in grams if g in self.index]
        return self.bias + self.weights[at].sum(axis=0) / max(1, len(grams)) ** 0.5


def _chances(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _altered(text: str, chance: random.Random, fillers: list[str]) -> list[str]:
    """A copy as found in the wild: words lost, the end cut, other words around it."""
    words = [w for w in _WORD.findall(text.lower()) if chance.random() > 0.04]
    if len(words) > 20:
        words = words[:chance.randrange(12, len(words) + 1)]
    before, after = (chance.choices(fillers, k=chance.choice([0, 0, 0, 2, 4])) for _ in range(2))
    return [*before, *words, *after] or ["text"]


@lru_cache(maxsize=1)
def train_license_model(seed: int = 11, steps: int = 150) -> LicenseModel:
    """Fit the classifier to altered copies of the known texts, then calibrate it."""
    chance = random.Random(seed)
    fillers = sorted({w for text in OTHER_TEXTS for w in _WORD.findall(text.lower())}) + [f"name{k}" for k in range(50)]
    classes = [*LICENSE_TEXTS, UNKNOWN]
    samples = [(_altered(text, chance, fillers), classes.index(family))
               for family, texts in [*LICENSE_TEXTS.items(), (UNKNOWN, OTHER_TEXTS)] for text in texts
               for _ in range(ALTERED_COPIES)]
    samples += [(chance.choices(fillers, k=chance.randrange(3, 40)), len(classes) - 1) for _ in range(200)]
    chance.shuffle(samples)
    fitted, held = samples[len(samples) // 5:], samples[:len(samples) // 5]
    index = {g: i for i, g in enumerate(sorted({g for words, _ in fitted for g in ngrams(words)}))}
    model = LicenseModel(classes, index, np.zeros((len(index), len(classes))), np.zeros(len(classes)), 1.0,
                         {f: [ngrams(_WORD.findall(t.lower())) for t in texts] for f, texts in LICENSE_TEXTS.items()})
    rows = [np.array([index[g] for g in ngrams(words)]) for words, _ in fitted]
    column, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scale = np.array([len(r) ** -0.5 for r in rows])
    target = np.eye(len(classes))[[label for _, label in fitted]]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
    squares = np.full_like(model.weights, 1e-6)
    for _ in range(steps):
        scores = model.bias + np.add.reduceat(model.weights[column], starts) * scale[:, None]
        error = (_chances(scores) - target) * scale[:, None]
        slope = np.zeros_like(model.weights)
        np.add.at(slope, column, error[owner])
        squares += slope ** 2
        model.weights -= 0.5 * slope / np.sqrt(squares)
        # The soft threshold leaves only n-grams that tell families apart.
        model.weights = np.sign(model.weights) * np.maximum(0, np.abs(model.weights) - 2e-3)
        model.bias -= 0.002 * (error / scale[:, None]).sum(axis=0)
    scores = np.array([model._scores(ngrams(words)) for words, _ in held])
    labels = np.array([label for _, label in held])
    losses = {t: -np.log(_chances(scores / t)[np.arange(len(held)), labels] + 1e-12).mean()
              for t in np.geomspace(0.2, 5, 25)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def scan_licenses(text: str, model: LicenseModel) -> list[dict]:
    """Licence notices of a text, in order and without overlaps, with positions in code points."""
    if not any(cue in text.lower() for cue in CUES):
        return []
    return [notice for paragraph in _PARAGRAPH.finditer(text) if any(cue in paragraph[0].lower() for cue in CUES)
            for notice in _scan_paragraph(text, *paragraph.span(), model)]


def _matching_span(words: list[str], at: int, known: set[str]) -> tuple[int, int]:
    """The words around one that read like a known text, bridging up to MOST_FOREIGN others."""
    def reach(step: int) -> int:
        last = here = at
        while 0 <= here + step < len(words) and abs(here - last) <= MOST_FOREIGN:
            pair = words[here] + " " + words[here + step] if step > 0 else words[here + step] + " " + words[here]
            here += step
            if pair in known:
                last = here
        return last

    return reach(-1), reach(1) + 1


def _scan_paragraph(text: str, begin: int, end: int, model: LicenseModel) -> list[dict]:
    places = [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text, begin, end)]
    words = [word for word, _, _ in places]
    cues = [i for i, word in enumerate(words) if any(cue in word or (" " in cue and cue.startswith(word + " ") and
            " ".join(words[i:i + 3]).startswith(cue)) for cue in CUES)]
    spans = {_matching_span(words, i, known) for i in cues for texts in model.texts.values() for known in texts}
    notices = []
    for low, high in spans:
        if high - low > 1:
            family, chance, overlap = model.classify(words[low:high])
            if family != UNKNOWN and chance >= LEAST_SPAN_PROBABILITY:
                # The square prefers two whole notices to one span over both.
                notices.append(((high - low) * overlap ** 2 * chance, low, high, family, chance, overlap))
    owner = [-1] * len(words)
    chosen = []

    def choose(low: int, high: int, family: str, chance: float, overlap: float) -> None:
        owner[low:high] = [len(chosen)] * (high - low)
        chosen.append((low, {"license": family, "start": places[low][1], "end": places[high - 1][2],
                             "probability": chance, "overlap": overlap}))

    for _, low, high, *notice in sorted(notices, key=lambda n: (-n[0], n[1], n[2])):
        if max(owner[low:high]) < 0:
            choose(low, high, *notice)
    # Wording around the other cues may grant a licence nobody here knows.
    for i in cues:
        if owner[i] < 0:
            low, high = i, i + 1
            while low > max(0, i - CUE_WORDS) and owner[low - 1] < 0:
                low -= 1
            while high < min(len(words), i + 1 + CUE_WORDS) and owner[high] < 0:
                high += 1
            family, chance, overlap = model.classify(words[low:high])
            if family != UNKNOWN or overlap >= LEAST_UNKNOWN_OVERLAP:
                choose(low, high, family, chance, overlap)
    return [notice for _, notice in sorted(chosen, key=lambda c: c[0])]


def find_licenses(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``licenses``, an array of notices, to every row.

    A notice has its ``license`` family (``unknown`` for licence wording that matches
    none), ``start`` and ``end`` in code points, the ``probability`` of the classifier and
    the ``overlap`` with a known text.  Null and empty texts have none.  ``keep`` names the
    other columns to return, by default all; a column called ``licenses`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "licenses"]
    fields = {"license": (StringType(), pa.string()), "start": (LongType(), pa.int64()), "end": (LongType(), pa.int64()),
              "probability": (DoubleType(), pa.float64()), "overlap": (DoubleType(), pa.float64())}
    notice = StructType()
    for name, (kind, _) in fields.items():
        notice.add(name, kind)
    schema = docs.select(*kept).schema.add("licenses", ArrayType(notice))
    arrow = pa.list_(pa.struct([(name, kind) for name, (_, kind) in fields.items()]))

    model = train_license_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = [scan_licenses(text, model) if text else [] for text in part.column("__text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, arrow)], names=[*kept, "licenses"])

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(read_table(spark, source_dir, "documents"), keep=["doc_id"])
