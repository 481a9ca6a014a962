"""Word shingles as 64-bit hashes, computed for whole Arrow columns at once.

A word is a maximal run of characters above U+0020, so every ASCII white space and
control character separates words.  A shingle is a run of ``width`` consecutive words
of one text.  A text with fewer words has a single shingle made of all of them, and a
text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial word hash; odd numbers are invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: Bytes hashed at a time, which bounds the scratch memory whatever a text's length.
_CHUNK = 1 << 18

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, _MASK, 256, dtype=np.uint64)
_POSITION_FACTORS = _random.integers(1, _MASK, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 2 * _CHUNK)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 1 << 64), 2 * _CHUNK)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column, and per text the index of its first word.

    The second array has one more entry than there are texts; a null text has no words.
    """
    if texts.type != pa.large_string():
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[first:last]
    bounds = offsets - first
    in_word = data > 32
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = in_word[inner]
    ends = in_word.copy()
    ends[:-1] &= ~in_word[1:]
    ends[inner - 1] = in_word[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # As many whole words as fit; a word longer than a chunk is hashed piecewise.
        upto = max(at + 1, int(np.searchsorted(stops, starts[at] + _CHUNK, side="right")))
        low, high = int(starts[at]), int(stops[upto - 1])
        if high - low > _CHUNK:
            hashes[at] = _long_word_hash(data[low:high])
        else:
            codes = _BYTE_CODES[data[low:high]] * _POWERS[:high - low]
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(codes, out=sums[1:])
            begin, end = starts[at:upto] - low, stops[at:upto] - low
            hashes[at:upto] = (sums[end] - sums[begin]) * _INVERSE_POWERS[begin]
        at = upto
    return mix(hashes), np.searchsorted(starts, bounds)


def _long_word_hash(word: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(word), _CHUNK):
        part = word[at:at + _CHUNK]
        total += scale * int((_BYTE_CODES[part] * _POWERS[:len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, len(part), 1 << 64) & _MASK
    return np.uint64(total & _MASK)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in text order, and per text the index of its first shingle."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    total = len(words)
    sums = np.zeros(total, dtype=np.uint64)
    for k in range(width):
        sums[:total - k] += words[k:] * _POSITION_FACTORS[k]
    room = np.repeat(first[1:], counts) - np.arange(total)
    keep = room >= width
    short = np.flatnonzero((counts > 0) & (counts < width))
    for text in short:
        own = words[first[text]:first[text + 1]]
        sums[first[text]] = (own * _POSITION_FACTORS[:len(own)]).sum(dtype=np.uint64)
    keep[first[short]] = True
    kept = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return mix(sums[keep]), np.concatenate([[0], np.cumsum(kept)])
