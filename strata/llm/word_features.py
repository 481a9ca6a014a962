"""Word and word-pair features of texts, hashed into a fixed number of buckets.

A feature is a word or two neighbouring words joined by one space.  Its bucket is the
CRC-32 of its UTF-8 bytes modulo the number of buckets.  Texts are read piece by piece, so
memory does not grow with their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import slices


@dataclass(frozen=True)
class WordFeatures:
    """How texts are cut into words, and how many buckets their features fall into.

    ``separators`` is the inside of a regular expression's character class: the ASCII
    characters that end a word.
    """

    separators: bytes
    buckets: int
    lower_ascii: bool = False
    #: Bytes of text cut into words at a time; a longer word is kept whole.
    piece_bytes: int = 1 << 20
    _word: re.Pattern = field(init=False, repr=False)
    _separator: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "_word", re.compile(b"[^" + self.separators + b"]+"))
        object.__setattr__(self, "_separator", re.compile(b"[" + self.separators + b"]"))

    def pieces(self, text: bytes) -> Iterator[np.ndarray]:
        """Buckets of all features of a UTF-8 text, in several arrays if it is long."""
        # Separators may name capital letters, so letters change before anything is cut.
        text = text.lower() if self.lower_ascii else text
        begin, before = 0, None
        while begin < len(text):
            end = len(text)
            if end - begin > self.piece_bytes:
                gap = self._separator.search(text, begin + self.piece_bytes)
                end = gap.end() if gap else end
            words = self._word.findall(text, begin, end)
            begin = end
            if not words:
                continue
            singles = list(map(crc32, words))
            # The CRC of a pair continues the CRC of its first word and the space.
            opened = list(map(crc32, repeat(b" "), singles))
            if before is None:
                pairs = map(crc32, words[1:], opened)
            else:
                pairs = map(crc32, words, [before, *opened])
            codes = np.concatenate([np.array(singles, dtype=np.int64), np.fromiter(pairs, dtype=np.int64)])
            yield codes % self.buckets
            before = opened[-1]

    def count(self, texts: DataFrame, text_col: str = "text") -> np.ndarray:
        """How many features of all texts fall into each bucket.

        One array of fixed length reaches the driver, however many texts there are.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(self.buckets, dtype=np.int64)
            for text in texts_of(batches):
                for piece in self.pieces(text or b""):
                    # Short texts touch few buckets, so they are not spread over a whole array.
                    if len(piece) * 16 < self.buckets:
                        np.add.at(total, piece, 1)
                    else:
                        total += np.bincount(piece, minlength=self.buckets)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

        parts = texts.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
        counted = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(self.buckets, dtype=np.int64)
        total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
        return total


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes | None]:
    """UTF-8 texts of the batches' ``text`` column."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield from part.column("text").cast(pa.binary()).to_pylist()
