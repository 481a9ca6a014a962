"""Packing of tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm treats whole sequences as genes.  A crossover injects the
best-filled sequences of one packing into another, dissolves those that now hold a piece
twice, and puts the displaced pieces back by best fit.  Pieces are dealt to shards of
bounded size.  Several islands evolve each shard apart, then receive the best packings
of the others and go on; the best packing of all of them wins.
"""

from __future__ import annotations

import base64
import math
import os
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table, slices
from strata.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
#: Pieces of a shard on average; larger shards waste less, smaller ones evolve faster.
SHARD_PIECES = 8192
ISLANDS = 3
POPULATION = 4
GENERATIONS = 12

END_OF_TEXT = "<|endoftext|>"
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


@lru_cache(maxsize=2)
def _encoders(folder: str):
    """The exact encoder, and a faster one for texts without runs of white space."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    exact = tiktoken.Encoding("exact", pat_str=SPLIT + r"|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=special)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT + r"|\s+", mergeable_ranks=ranks, special_tokens=special)
    return exact, plain


_SPACE = np.arange(256) <= 32
#: First bytes of white space characters outside ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def encode(text: str, folder: str) -> list[int]:
    """Token ids of a text in the byte-level vocabulary of ``folder``."""
    exact, plain = _encoders(folder)
    if END_OF_TEXT in text:
        return exact.encode(text, allowed_special="all")
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    space = _SPACE[data]
    runs = (space[1:] & space[:-1]).any() or _WIDE_SPACE[data].any()
    return (exact if runs else plain).encode_ordinary(text)


def tokenize_into_pieces(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                         size: int = SEQUENCE_TOKENS, separator: int = 0) -> DataFrame:
    """Cut the ids of every text, ended by ``separator``, into pieces of ``size`` ids.

    Returns ``(id, piece, start, length, ids_crc32)``.  Only the first piece of a text may
    be shorter than ``size``.  A null text counts as an empty one, whose single piece
    holds the separator.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.array([*encode(text or "", folder), separator], dtype="<u4")
                    end = (len(ids) - 1) % size + 1
                    start = piece = 0
                    while start < len(ids):
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                        start, end, piece = end, end + size, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long")


class _Bins:
    """Open sequences, found by the smallest free space that a piece fits in."""

    def __init__(self, size: int, bins: list[list[int]], lengths: list[int]):
        self.bins, self.free, self.mask = [], [[] for _ in range(size + 1)], 0
        self.size = size
        for own in bins:
            self._file(own, size - sum(lengths[i] for i in own))

    def _file(self, own: list[int], free: int) -> None:
        self.free[free].append(own)
        self.mask |= 1 << free

    def put(self, item: int, length: int) -> None:
        fitting = self.mask >> length
        if fitting:
            free = (fitting & -fitting).bit_length() - 1 + length
            own = self.free[free].pop()
            if not self.free[free]:
                self.mask &= ~(1 << free)
        else:
            own, free = [], self.size
        own.append(item)
        self._file(own, free - length)

    def all(self) -> list[list[int]]:
        return [own for same in self.free for own in same]


def best_fit(items: list[int], lengths: list[int], size: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    """Put items, in their order, where they leave the least space; fullest sequences first."""
    open_bins = _Bins(size, [list(b) for b in bins or []], lengths)
    for item in items:
        open_bins.put(item, lengths[item])
    return open_bins.all()


def _fitness(bins: list[list[int]], lengths: list[int], size: int) -> tuple[int, float]:
    """Fewer sequences are better, then more uneven ones."""
    return -len(bins), sum((sum(lengths[i] for i in own) / size) ** 2 for own in bins)


def crossover(giver: list[list[int]], taker: list[list[int]], lengths: list[int], size: int,
              chance: random.Random) -> list[list[int]]:
    """Inject well-filled sequences of one packing into the other and refit what they displace."""
    best = giver[:max(1, len(giver) // 2)]
    begin = chance.randrange(len(best))
    injected = best[begin:begin + max(1, len(best) // 4)]
    taken = {item for own in injected for item in own}
    whole = [own for own in taker if taken.isdisjoint(own)]
    displaced = [item for own in taker if not taken.isdisjoint(own) for item in own if item not in taken]
    # The emptiest sequences give up their pieces too, which makes room to close one.
    spare = max(1, len(whole) // 50)
    displaced += [item for own in whole[len(whole) - spare:] for item in own]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    return best_fit(displaced, lengths, size, injected + whole[:len(whole) - spare])


def evolve(lengths: list[int], size: int, immigrants: list[list[list[int]]], seed: int,
           population: int = POPULATION, generations: int = GENERATIONS) -> list[list[int]]:
    """Best packing that one island finds, starting from immigrants and best-fit packings."""
    chance = random.Random(seed)
    least = math.ceil(sum(lengths) / size)
    people = list(immigrants)
    while len(people) < population:
        blur = 0 if not people else size // 20
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] + chance.random() * blur, reverse=True)
        people.append(best_fit(order, lengths, size))
        if len(people[-1]) == least:
            return people[-1]
    people.sort(key=lambda bins: _fitness(bins, lengths, size), reverse=True)
    for _ in range(generations):
        if len(people[0]) == least:
            break
        giver, taker = chance.sample(people, 2)
        people.append(crossover(giver, taker, lengths, size, chance))
        people.sort(key=lambda bins: _fitness(bins, lengths, size), reverse=True)
        people.pop()
    return people[0]


def _as_assignment(bins: list[list[int]], count: int) -> list[int]:
    out = [0] * count
    for number, own in enumerate(bins):
        for item in own:
            out[item] = number
    return out


def _as_bins(assignment: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(assignment) + 1)]
    for item, number in enumerate(assignment):
        bins[number].append(item)
    return bins


def _island_epoch(shards: DataFrame, size: int, islands: int, epoch: int) -> DataFrame:
    """Evolve each shard on every island; ``elites`` holds the packings that migrate in."""
    @F.udf("array<int>")
    def run(shard, island, lengths, elites):
        # An island takes in the packings of the others beside its own.
        best = evolve(lengths, size, [_as_bins(e) for e in elites or []], hash((shard, island, epoch)))
        return _as_assignment(best, len(lengths))

    evolved = (shards.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
               .repartition("shard", "island")
               .withColumn("packing", run("shard", "island", "lengths", "elites")))
    return evolved.groupBy("shard").agg(F.first("lengths").alias("lengths"), F.collect_list("packing").alias("elites"))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, islands: int = ISLANDS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``size``.

    Pieces in a sequence follow each other without gaps from offset 0.  Rows may repeat;
    each is placed.  The input is read more than once, so pass a table or a checkpoint.
    """
    short = pieces.where(F.col("length") < size)
    full = pieces.where(F.col("length") >= size)
    shards = max(1, round(short.count() / SHARD_PIECES))
    columns = pieces.columns
    # Dealt by row number, so that equal rows spread over the shards like any others.
    dealt = (short.withColumn("__row", F.monotonically_increasing_id())
             .groupBy(F.pmod(F.xxhash64("__row"), F.lit(shards)).alias("shard"))
             .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("rows"))).checkpoint()
    state = dealt.select("shard", F.col("rows.length").alias("lengths"),
                         F.lit(None).cast("array<array<int>>").alias("elites"))
    for epoch in range(2):
        state = _island_epoch(state, size, islands, epoch)
    ranked = F.transform("elites", lambda e: F.struct(F.array_max(e).alias("last"), e.alias("packing")))
    best = state.select("shard", F.array_min(ranked)["packing"].alias("packing"))
    before = Window.partitionBy("shard", "number").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.join(best, "shard")
              .select("shard", F.posexplode(F.arrays_zip("rows", "packing")).alias("place", "at"))
              .select("shard", F.col("at.packing").alias("number"), "place", "at.rows.*")
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")))
              .select(*columns, (F.col("shard") * (1 << 32) + F.col("number")).alias("sequence_id"), "offset"))
    # Sequences of one full piece are numbered downwards from -1.
    alone = full.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))
    return placed.union(alone)


def pack_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack them; ``folder`` defaults to TOKENIZER_DIR."""
    checkpoint_dir(docs.sparkSession)
    pieces = tokenize_into_pieces(docs, folder or os.environ["TOKENIZER_DIR"]).checkpoint()
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"))
