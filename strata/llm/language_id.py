"""Language identification with a small convolutional network over UTF-8 bytes.

Filters of several widths slide over windows of a fixed number of bytes; each filter
keeps its largest response in the window, and a softmax layer turns these into language
probabilities.  The network is trained in numpy on windows of labelled texts.  A text is
judged by the mean probabilities of all its windows, weighted by their bytes.

Because a filter's response is a sum over the bytes it covers, prediction looks up
precomputed sums for byte pairs instead of multiplying matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table, slices

WINDOW = 256
#: Filter widths in bytes; even, so that whole byte pairs cover them.
WIDTHS = (2, 4, 6)
FILTERS = 8
EMBEDDING = 8
#: About so many labelled texts a language are used for training.
TRAINING_TEXTS = 1000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Trained weights and the languages in the order of the outputs."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """For each pair offset the summed responses of all filters that reach so far."""
        tables = []
        for pair in range(max(WIDTHS) // 2):
            parts = []
            for width, weights in zip(WIDTHS, self.filters, strict=True):
                if 2 * pair < width:
                    first = self.embedding @ weights[2 * pair]
                    second = self.embedding @ weights[2 * pair + 1]
                    parts.append((second[:, None, :] + first[None, :, :]).reshape(1 << 16, FILTERS))
            tables.append(np.concatenate(parts, axis=1).astype(np.float32))
        return tables


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _padded(windows: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(w[:length].ljust(length) for w in windows), dtype=np.uint8).reshape(-1, length)


def train(samples: list[tuple[str, str]], epochs: int = 6, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit the network to ``(text, language)`` windows with Adam steps."""
    chance = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    target = np.array([languages.index(language) for _, language in samples], dtype=np.int64)
    encoded = [text.lower().encode()[:WINDOW] for text, _ in samples]
    weights = [chance.normal(0, 0.5, (256, EMBEDDING))]
    weights += [chance.normal(0, (EMBEDDING * w) ** -0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    weights += [chance.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs if samples else 0):
        order = chance.permutation(len(samples))
        for low in range(0, len(order), 64):
            rows = order[low:low + 64]
            # Half the windows are cut short, so that short texts are learned too.
            cut = np.where(chance.random(len(rows)) < 0.5, chance.integers(12, WINDOW, len(rows)), WINDOW)
            windows = _padded([encoded[r][:c] for r, c in zip(rows, cut, strict=True)], WINDOW + max(WIDTHS))
            gradients = _gradients(weights, windows, target[rows])
            step += 1
            for weight, gradient, moment in zip(weights, gradients, moments, strict=True):
                moment[0] += 0.1 * (gradient - moment[0])
                moment[1] += 0.001 * (gradient ** 2 - moment[1])
                scaled = moment[0] / (1 - 0.9 ** step)
                weight -= rate * scaled / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, weights[0], weights[1:-2], weights[-2], weights[-1])


def _gradients(weights: list[np.ndarray], windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    embedding, filters, output, bias = weights[0], weights[1:-2], weights[-2], weights[-1]
    vectors = embedding[windows]
    rows, pooled, places = np.arange(len(windows)), [], []
    for width, own in zip(WIDTHS, filters, strict=True):
        response = sum(vectors[:, k:k + WINDOW] @ own[k] for k in range(width))
        places.append(response.argmax(axis=1))
        pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    features = np.concatenate(pooled, axis=1)
    error = _softmax(features @ output + bias)
    error[rows, target] -= 1
    error /= len(rows)
    back = error @ output.T
    d_embedding, d_filters = np.zeros_like(embedding), []
    for n, (width, own) in enumerate(zip(WIDTHS, filters, strict=True)):
        signal, d_own = back[:, n * FILTERS:(n + 1) * FILTERS], np.zeros_like(own)
        for k in range(width):
            seen = windows[rows[:, None], places[n] + k]
            d_own[k] = np.einsum("rfe,rf->ef", embedding[seen], signal)
            np.add.at(d_embedding, seen, signal[:, :, None] * own[k].T[None])
        d_filters.append(d_own)
    return [d_embedding, *d_filters, features.T @ error, error.sum(axis=0)]


def predict(model: LanguageModel, tables: list[np.ndarray], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of lower-case UTF-8 texts, from all their bytes.

    The second result is how certain the single windows are: the mean of their highest
    probabilities, which stays high where a text changes between languages.
    """
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    first = np.concatenate([[0], np.cumsum(counts)])
    tail = max(WIDTHS)
    data = np.full(first[-1] * WINDOW + tail, 32, dtype=np.uint8)
    for text, window in zip(texts, first, strict=False):
        data[window * WINDOW:window * WINDOW + len(text)] = np.frombuffer(text, dtype=np.uint8)
    pairs = data[:-1].astype(np.uint16) | (data[1:].astype(np.uint16) << np.uint16(8))
    features = np.empty((first[-1], FILTERS * len(WIDTHS)), dtype=np.float32)
    for low in range(0, int(first[-1]), 32):
        high = min(low + 32, int(first[-1]))
        begin, end = low * WINDOW, high * WINDOW
        response = tables[0][pairs[begin:end]]
        for offset, table in enumerate(tables[1:], 1):
            # A window's last filters reach into the next bytes, as in training.
            response[:, -table.shape[1]:] += table[pairs[begin + 2 * offset:end + 2 * offset]]
        features[low:high] = response.reshape(high - low, WINDOW, -1).max(axis=1)
    chances = _softmax(features @ model.output + model.bias)
    sizes = np.full(first[-1], WINDOW, dtype=np.float64)
    sizes[first[1:] - 1] = [max(1, len(t) - (c - 1) * WINDOW) for t, c in zip(texts, counts, strict=True)]
    total = np.add.reduceat(chances * sizes[:, None], first[:-1])
    certain = np.add.reduceat(chances.max(axis=1) * sizes, first[:-1])
    size = np.add.reduceat(sizes, first[:-1])
    return total / size[:, None], certain / size


def train_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
             texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on about ``texts`` rows of each language of ``docs``, two windows from each.

    Rows are picked by a hash of their id, windows by a hash of id and length, so the
    same table always gives the same model.  Rows without a language or letters do not
    count.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return train([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))])
    draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    room = F.greatest(F.length(text_col) - WINDOW, F.lit(0)) + 1
    windows = [F.substring(F.col(text_col), (F.pmod(F.xxhash64(id_col, F.lit(k)), room) + 1).cast("int"), F.lit(WINDOW))
               for k in range(2)]
    sample = (labelled.where(draw < share[F.col(lang_col)])
              .select(F.explode(F.array(*windows)).alias("window"), F.col(lang_col).alias("lang")))
    return train(sorted((r.window, r.lang) for r in sample.collect()))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None, by_window: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row of ``docs``.

    All bytes of a text count.  A text that is null or has no letter gets ``und`` and
    score 0, as does every text when the model knows no language.  Columns of these
    names are replaced; the others are kept, or only those named in ``keep``.

    With ``by_window``, the score is the mean of the windows' highest probabilities, each for
    its own language.  A text in several languages then scores as high as one in a single one.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, F.when(has_letter, F.lower(text_col)).alias("__lower"))
    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables()
        for batch in batches:
            for part in slices(batch, "__lower"):
                texts = part.column("__lower").cast(pa.binary()).to_pylist()
                known = [k for k, t in enumerate(texts) if t is not None and model.languages]
                names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
                if known:
                    chances, certain = predict(model, tables, [texts[k] for k in known])
                    for k, best, score in zip(known, chances.argmax(axis=1), certain if by_window else chances.max(axis=1), strict=True):
                        names[k], scores[k] = model.languages[best], min(1.0, float(score))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=[*kept, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_on(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model, keep=["doc_id", "held_out"])
