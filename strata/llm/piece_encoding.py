"""SentencePiece encoding and decoding as a streaming Viterbi search.

At every character the search keeps the best piece that ends there.  No piece is longer
than a known number of characters, so only the paths that end within that distance are
alive; as soon as they all pass one boundary, the ids before it are final and are
released.  Memory is bounded whatever a text's length.

For a unigram model the best path has the largest sum of scores.  For a BPE model a path
is allowed only if merging any two neighbouring pieces afresh gives the same two pieces;
exactly one path to each character meets this, and it is the one that merging the whole
text gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from strata.llm.tables import read_table, slices

SPACE = "▁"
#: Characters after which the search looks for a boundary that all paths share.
_STRIDE = 512
#: Encoded words that a task remembers; the first ones stay, as frequent words come early.
_MEMORY = 1_200_000
#: Characters at the start of a word for which the search is remembered.
_START = 8
_SINGLE = (1,)
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """Pieces and scores, and the search over them.

    ``merges`` says whether the pieces come from BPE merges.  Characters outside the
    vocabulary become byte pieces (``<0x..>``) where it has them, else ``unknown``.
    """

    def __init__(self, pieces: list[str], scores: list[float], merges: bool, unknown: int = 0,
                 special: Iterable[int] = ()):
        bytes_at = {int(p[3:5], 16): i for i, p in enumerate(pieces) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        special = {*special, *bytes_at.values(), unknown}
        self.pieces, self.scores, self.merges, self.unknown = pieces, scores, merges, unknown
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.longest = max(map(len, self.ids), default=1)
        self.byte_ids = [bytes_at.get(b, unknown) for b in range(256)]
        self.least = min((scores[i] for i in self.ids.values()), default=0) - 10
        self.output = [p.encode() for p in pieces]
        for byte, i in bytes_at.items():
            self.output[i] = bytes([byte])
        for i in special - set(bytes_at.values()):
            self.output[i] = b""
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        #: Lengths of the pieces that end in two given characters, longest first.
        self.endings = {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}
        self.allowed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.starts: dict[str, tuple[list[float], list[int]]] = {}
        # Between words no piece of a usual vocabulary crosses, so words can be remembered.
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            top, at = None, 0
            for k in range(len(parts) - 1):
                found = self.ids.get(parts[k] + parts[k + 1])
                if found is not None and (top is None or self.scores[found] > top):
                    top, at = self.scores[found], k
            if top is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self.allowed) > _MEMORY:
            self.allowed.clear()
        found = self.allowed[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return found

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Pieces of a text that arrives in parts, each released once no path can change it."""
        text, best, back, done = "", [0.0], [0], 0
        for part in characters:
            for low in range(0, len(part), _STRIDE):
                text += part[low:low + _STRIDE]
                self._advance(text, best, back)
                if len(text) < _STRIDE:
                    continue
                final = self._shared_boundary(back)
                if final > done:
                    yield from self._walk(text, back, done, final)
                    # The piece before the boundary stays, to judge what may follow it.
                    keep = final - back[final]
                    text, best, back, done = text[keep:], best[keep:], back[keep:], final - keep
        yield from self._walk(text, back, done, len(back) - 1)

    def _advance(self, text: str, best: list[float], back: list[int]) -> None:
        ids, merges, allowed, endings = self.ids, self.merges, self.allowed, self.endings
        for end in range(len(back), len(text) + 1):
            chosen, top = 1, None
            for length in endings.get(text[end - 2:end] if end > 1 else text[:1], _SINGLE):
                begin = end - length
                if begin < 0:
                    continue
                piece = text[begin:end]
                known = piece in ids
                if not known and length > 1:
                    continue
                if merges:
                    left = text[begin - back[begin]:begin]
                    fits = allowed.get((left, piece))
                    if fits if fits is not None else self._may_follow(left, piece):
                        chosen = length
                        break
                else:
                    score = best[begin] + (self.scores[ids[piece]] if known else self.least)
                    if top is None or score > top:
                        chosen, top = length, score
            back.append(chosen)
            best.append(top or 0.0)

    def _shared_boundary(self, back: list[int]) -> int:
        """The last boundary on every path that a later piece can continue."""
        alive = set(range(max(0, len(back) - self.longest), len(back)))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - back[last])
        return alive.pop()

    def _walk(self, text: str, back: list[int], begin: int, end: int) -> list[str]:
        out = []
        while end > begin:
            out.append(text[end - back[end]:end])
            end -= back[end]
        return out[::-1]

    def piece_ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def encode(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        if not self.words_apart:
            return [i for p in self.stream([text]) for i in self.piece_ids(p)]
        words = _SEGMENT.findall(text)
        known = self.known
        out = list(map(known.get, words))
        if None in out:
            for at, ids in enumerate(out):
                if ids is None:
                    out[at] = self._learn(words[at])
        return list(chain.from_iterable(out))

    def _learn(self, word: str) -> tuple[int, ...]:
        found = self.known.get(word)
        if found is None:
            pieces = self._short(word) if len(word) < _STRIDE else self.stream([word])
            found = tuple([i for p in pieces for i in self.piece_ids(p)])
            if len(word) <= 64 and len(self.known) < _MEMORY:
                self.known[word] = found
        return found

    def _short(self, word: str) -> list[str]:
        """The search over a word that is shorter than its window, resumed after a known start."""
        start = word[:_START]
        found = self.starts.get(start)
        if found is None:
            found = [0.0], [0]
            self._advance(start, *found)
            if len(self.starts) < _MEMORY // 4:
                self.starts[start] = found
        best, back = map(list.copy, found)
        self._advance(word, best, back)
        return self._walk(word, back, 0, len(word))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids, without the space that normalisation puts in front."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(path: str) -> tuple[PieceModel, object]:
    """A SentencePiece model file as a :class:`PieceModel`, and its normaliser."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=path)
    count = source.get_piece_size()
    scores = [source.get_score(i) for i in range(count)]
    special = [i for i in range(count) if source.is_control(i) or source.is_unknown(i) or source.is_unused(i)]
    pieces = [source.id_to_piece(i) for i in range(count)]
    # Merge ranks are whole numbers, log probabilities are not.
    merges = all(score == int(score) for score in scores)
    return PieceModel(pieces, scores, merges, source.unk_id(), special), source.normalize


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the ids of every text, their number, and the text decoded from them.

    New columns are ``ids``, ``n_ids`` and ``decoded``; they replace columns of the same
    name.  ``keep`` names the other columns to return, by default all.  A null text counts
    as an empty one, which has no ids.
    """
    added = ["ids", "n_ids", "decoded"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = docs.select(*kept).schema.add("ids", ArrayType(IntegerType())).add("n_ids", "long").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, normalize = load_model(model_path)
        for batch in batches:
            for part in slices(batch, "__text"):
                rows = [model.encode(normalize(text)) if text else [] for text in part.column("__text").to_pylist()]
                sizes = np.array([len(ids) for ids in rows], dtype=np.int64)
                flat = np.fromiter(chain.from_iterable(rows), dtype=np.int32, count=int(sizes.sum()))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(sizes),
                     pa.array([model.decode(ids) for ids in rows], pa.string())], names=[*kept, *added])

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as piece ids, and decoded again; the model is found by TOKENIZER_DIR."""
    docs = read_table(spark, source_dir, "documents")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=["doc_id"])
