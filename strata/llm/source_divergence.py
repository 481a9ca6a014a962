"""How the vocabulary of each source differs from the other sources of its language.

Texts are cut at white space into chunks, which are counted per block of documents.  Each
distinct chunk of the corpus is split into terms once, and the terms are joined back to the
counts.  A term that reaches a document through several chunks, such as ``word`` and
``word,``, still counts that document once.  Which terms are frequent enough is found first, so
only those are counted per source.

All shares are whole billionths computed in integers, so results do not depend on the order
of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.shingles import word_hashes
from strata.llm.tables import corpus_session, read_table, slices
from strata.session import checkpoint_dir, scratch_path
from strata.sources.sinks import write_table

#: A term is a run of ASCII letters and of all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms in fewer documents of a language are ignored there.
LEAST_DOCUMENTS = 30
#: How many of its most typical terms are listed per source.
LISTED_TERMS = 50
#: Added to every count, so that absent terms have a share too.
SMOOTHING = 5
UNIT = 1_000_000_000

#: Most bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 32 << 20
#: Bits of the map that tells blocks which chunks are still wanted.
MARKS = 1 << 24
#: Shares compared at once: sources times terms.
TILE = 1 << 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join record batches to tables with about :data:`BLOCK_BYTES` of text."""
    waiting, size = [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            if waiting and size + part.nbytes > BLOCK_BYTES:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, size = [], 0
            waiting.append(part)
            size += part.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _places(chunks: pa.Array) -> np.ndarray:
    """The bit of each chunk in a map of :data:`MARKS` bits, by the hash of its first word."""
    hashes, first = word_hashes(chunks)
    return (np.append(hashes, np.uint64(0))[first[:-1]] % np.uint64(MARKS)).astype(np.int64)


def mark_chunks(chunks: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which every given chunk has set its bit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(batch.column("chunk")))], names=["place"])

    parts = (chunks.select("chunk").mapInArrow(run, "place long").groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % (1 << 15)).alias("bits")).collect())
    marks = np.zeros((MARKS >> 15, 1 << 12), dtype=np.uint8)
    for row in parts:
        marks[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks.reshape(-1)


def count_chunks(docs: DataFrame, by: list[str], marks: np.ndarray | None = None) -> DataFrame:
    """Documents and occurrences ``n`` per distinct chunk and values of the ``by`` columns.

    Each block of documents gives its own rows, so those of one chunk still have to be added
    up.  With ``marks``, chunks whose bit is not set are left out; a few others stay.
    """
    schema = docs.select(*by).schema.add("chunk", "string").add("documents", "long").add("n", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            columns = [table[c].combine_chunks().dictionary_encode() for c in by]
            sizes = [len(c.dictionary) for c in columns]
            group = np.ravel_multi_index([c.indices.to_numpy() for c in columns], sizes)
            # Documents are numbered group by group, so sorted uses of a chunk are in groups too.
            in_order = np.argsort(group, kind="stable")
            number = np.empty(len(table), dtype=np.int64)
            number[in_order] = np.arange(len(table))

            words = pc.ascii_split_whitespace(table["text"].combine_chunks().cast(pa.large_string()))
            coded = pc.list_flatten(words).dictionary_encode()
            chunks, uses = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            wanted = None
            if marks is not None:
                places = _places(chunks)
                wanted = (marks[places >> 3] >> (places & 7) & 1).astype(bool)[uses]
            uses *= len(table)
            uses += number[pc.list_parent_indices(words).to_numpy()]
            # The words of a block take the most memory and are no longer needed.
            del words, coded
            uses = np.sort(uses if wanted is None else uses[wanted])
            if not len(uses):
                continue
            chunk = uses // len(table)
            groups = group[in_order][uses - chunk * len(table)]
            new = np.append(True, (chunk[1:] != chunk[:-1]) | (groups[1:] != groups[:-1]))
            starts = np.flatnonzero(new)
            documents = np.add.reduceat(np.append(True, uses[1:] != uses[:-1]), starts, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                *[c.dictionary.take(pa.array(at)) for c, at in zip(columns, np.unravel_index(groups[starts], sizes))],
                chunks.take(pa.array(chunk[starts])).cast(pa.string()), pa.array(documents),
                pa.array(np.diff(np.append(starts, len(uses))))], names=schema.names)

    return docs.select(*by, "text").mapInArrow(run, schema)


def terms_of_chunks(docs: DataFrame, least_documents: int) -> DataFrame:
    """``(lang, chunk, term)`` for all terms in at least ``least_documents`` documents of a language.

    A term appears as often as the chunk repeats it.  Every distinct chunk is split once.  A
    term is in at most as many documents as its chunks together, and in at least as many as
    the commonest of them.  Only where these bounds leave it open are its documents counted.
    """
    spark = docs.sparkSession
    by_lang = (count_chunks(docs, ["lang"]).repartition("chunk")
               .groupBy("chunk", "lang").agg(F.sum("documents").alias("documents"))
               .groupBy("chunk").agg(F.collect_list(F.struct("lang", "documents")).alias("langs")))
    lower = F.translate("chunk", _UPPER, _UPPER.lower())
    split = (by_lang.select("chunk", "langs", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
             .select("chunk", "term", F.inline("langs")))
    split = write_table(split, scratch_path(spark, "chunks"))
    bounds = split.groupBy("lang", "term").agg(
        F.sum("documents").alias("most"), (F.max("documents") < least_documents).alias("open"))
    possible = write_table(split.join(bounds.where(F.col("most") >= least_documents), ["lang", "term"])
                           .select("lang", "chunk", "term", "open"), scratch_path(spark, "possible-terms"))

    unsure = possible.where("open").drop("open")
    found = count_chunks(docs.withColumn("document", F.monotonically_increasing_id()), ["lang", "document"],
                         mark_chunks(unsure))
    frequent = (found.join(unsure, ["lang", "chunk"]).groupBy("lang", "term")
                .agg(F.countDistinct("document").alias("documents")).where(F.col("documents") >= least_documents))
    return possible.where("NOT open").drop("open").unionByName(unsure.join(frequent, ["lang", "term"], "left_semi"))


def count_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences ``n`` per language, source and term, for terms frequent in the language."""
    terms = write_table(terms_of_chunks(docs, least_documents), scratch_path(docs.sparkSession, "frequent-terms"))
    # The terms are few beside the counts, so they are looked up in a hash table per partition.
    return (count_chunks(docs, ["lang", "source"]).drop("documents")
            .join(terms.hint("shuffle_hash"), ["lang", "chunk"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, at least 1."""
    smoothed = (count + SMOOTHING).cast("decimal(27,0)") * F.lit(UNIT).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(27,0)")
    return F.when(whole > 0, F.call_function("div", smoothed, whole) + 1).otherwise(F.lit(1).cast("long"))


def _compare_sources(table: pa.Table) -> pa.Table:
    """Sums of absolute share differences between all sources of a language, over some terms."""
    is_base = pc.is_null(table["term"])
    bases, terms = table.filter(is_base), table.filter(pc.invert(is_base))
    coded = terms["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(bases["share"].to_numpy()[:, None], len(coded.dictionary), axis=1)
    rows = pc.index_in(terms["source"], value_set=bases["source"].combine_chunks()).to_numpy()
    shares[rows, coded.indices.to_numpy()] = terms["share"].to_numpy()
    sums = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(bases), dtype=bool))
    return pa.table({"lang": bases["lang"].take(pa.array(one)), "source": bases["source"].take(pa.array(one)),
                     "item": bases["source"].take(pa.array(other)), "value": sums[one, other]})


def compare_vocabularies(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                         listed_terms: int = LISTED_TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own typical terms.

    Reads ``text``, ``lang`` and ``source``; null counts as empty text.  Two kinds of rows:

    * ``part`` ``pair``: ``item`` is another source of the language and ``value`` the sum of
      absolute differences of their shares over all kept terms;
    * ``part`` ``term``: ``item`` is a term that is commoner in this source than in its
      language, and ``value`` the difference; only the ``listed_terms`` largest.

    Ranks start at 1, equal values by the item's bytes.  A source without terms is compared
    like any other; a language without kept terms has differences of 0.  Repeated rows count
    as documents of their own.  No documents give no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    in_lang = F.sum("n").over(Window.partitionBy("lang", "term")).alias("n_lang")
    counted = write_table(count_terms(filled, least_documents).select("*", in_lang), scratch_path(spark, "terms"))

    sizes = counted.select("lang", "term", "n_lang").distinct().groupBy("lang").agg(
        F.count("term").alias("terms"), F.sum("n_lang").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (filled.select("lang", "source").distinct()
              .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]))
    sources = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    tiles = F.floor(F.col("terms") * sources / TILE) + 1
    groups = groups.withColumn("tiles", tiles).checkpoint()

    shares = counted.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "tiles", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("n_lang"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    absent = share(F.lit(0), F.col("total"), F.col("terms")).alias("share")
    bases = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"),
                          "source", F.lit(None).cast("string").alias("term"), absent)
    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "tiles").alias("tile"), "source", "term", "share")
    pairs = (bases.unionByName(cells).groupBy("lang", "tile")
             .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    typical = shares.where(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item").asc())
    ranked = [found.withColumn("rank", F.row_number().over(order)) for found in (pairs, typical)]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked[0].withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(ranked[1].where(F.col("rank") <= listed_terms)
                         .withColumn("part", F.lit("term")).select(*columns)))


def source_vocabularies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The comparison of all sources of the documents table."""
    return compare_vocabularies(read_table(corpus_session(spark), source_dir, "documents"))


SOURCE_VOCABULARIES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source FROM documents),
uses AS (
    SELECT doc, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM docs)),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
langs AS (SELECT lang, sum(n) AS total, count(*) AS terms FROM kept GROUP BY lang),
groups AS (
    SELECT lang, source, coalesce(total, 0) AS total, terms, lang_total
    FROM (SELECT DISTINCT lang, source FROM docs)
    LEFT JOIN (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL) USING (lang, source)
    LEFT JOIN (SELECT lang, total AS lang_total, terms FROM langs) USING (lang)),
shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (g.total + 5 * g.terms) AS p,
           1 + 1000000000::HUGEINT * (k.n + 5) // (g.lang_total + 5 * g.terms) AS q
    FROM groups g JOIN kept k ON k.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
               FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
