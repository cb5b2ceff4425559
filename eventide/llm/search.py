"""Ranked lexical search: the best documents for many query texts at once."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from eventide.llm.shared import saved, text_bytes, words
from eventide.sources.tables import read_table

# Documents that one task scores, and queries that it scores them for.
SHARD_DOCUMENTS, BLOCK_QUERIES = 20_000, 1_000
# Bits of the filter that leaves words of no query out of the index. One byte array holds a part of it.
_FILTER_BITS, _PART_BITS = 1 << 23, 1 << 15

_TERMS = "struct<size:bigint,terms:array<binary>,counts:array<int>>"


class _QueryWords(dict):
    """Whether words pass the filter of query words, each looked up once."""

    def __init__(self, parts: dict[int, bytes]):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: bytes) -> bool:
        part, bit = divmod(xxh64_intdigest(word, 42) % _FILTER_BITS, _PART_BITS)
        bits = self.parts.get(part)
        found = bits is not None and bits[bit >> 3] >> (bit & 7) & 1 == 1
        if len(self) < 1_000_000:
            self[word] = found
        return found


def _counted(text: str | Column, parts: dict[int, bytes] | None = None) -> Column:
    """How many words a text has, and its distinct words with their counts; only those that pass a filter, if given."""
    @F.arrow_udf(_TERMS)
    def count(texts: pa.Array) -> pa.Array:
        wanted = None if parts is None else _QueryWords(parts)
        sizes, terms, counts, ends = [], [], [], [0]
        for text in texts:
            found = words(text.as_py())
            sizes.append(len(found))
            for term, n in Counter(found).items():
                if wanted is None or wanted[term]:
                    terms.append(term)
                    counts.append(n)
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays([
            pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary())),
            pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["size", "terms", "counts"])

    return count(text_bytes(text))


def best_scores(postings: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the ``k`` best, and their exact scores.

    ``postings`` has, rarest word first, the places of a word's documents, each
    once, and what the word adds to their scores. A document gets an accumulator
    when a word first touches it. Once the words that are left can't lift a new
    document to the k-th best score so far, no more are made, and only those
    that exist are updated. Documents that tie with the k-th stay.
    """
    scores, open_ = np.zeros(size, "i8"), True
    bounds = [int(added.max(initial=0)) for _, added in postings]
    left = sum(bounds)
    for (at, added), bound in zip(postings, bounds):
        if not open_:
            added = np.where(scores[at] > 0, added, 0)
        scores[at] += added
        left -= bound
        if open_ and left:
            made = scores[scores > 0] if left < int(scores.max(initial=0)) else ()
            open_ = len(made) < k or left >= np.partition(made, len(made) - k)[len(made) - k]
    found = np.flatnonzero(scores)
    if len(found) > k:
        least = np.partition(scores[found], len(found) - k)[len(found) - k]
        found = found[scores[found] >= least]
    return found, scores[found]


def _shard_search(k: int, id_type: pa.DataType):
    """A function that scores one shard of documents for one block of query words."""
    names = ["query", "doc", "score"]

    def search(docs: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(docs) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), id_type, pa.int64())], names)
        docs, queries = docs.combine_chunks(), queries.sort_by([("query", "ascending"), ("df", "ascending"), ("term", "ascending")])
        vocabulary = pc.unique(queries["term"])
        own = pc.index_in(pc.list_flatten(docs["terms"]), value_set=vocabulary)
        used = own.is_valid().to_numpy()
        code = own.fill_null(0).to_numpy()[used]
        doc = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["terms"]).to_numpy())[used]
        tf = pc.list_flatten(docs["counts"]).to_numpy()[used].astype("i8")
        order = np.argsort(code, kind="stable")
        doc, share = doc[order], (1_000_000_000 * tf // (1000 * tf + 8 * docs["norm"].to_numpy()[doc]))[order]
        starts = np.searchsorted(code[order], np.arange(len(vocabulary) + 1))
        asked = pc.index_in(queries["term"], value_set=vocabulary).to_numpy()
        weights, query = (queries["weight"].to_numpy() * queries["n"].to_numpy()), queries["query"].to_numpy()
        edges = np.flatnonzero(np.diff(query, prepend=query[0] - 1, append=query[-1] + 1))
        found = []
        for first, last in zip(edges.tolist(), edges[1:].tolist()):
            spans = ((slice(starts[asked[i]], starts[asked[i] + 1]), weights[i]) for i in range(first, last))
            at, scores = best_scores([(doc[s], share[s] * w) for s, w in spans], len(docs), k)
            best = pa.table([np.full(len(at), query[first]), docs["doc"].take(at), scores], names)
            found.append(best.sort_by([("score", "descending"), ("doc", "ascending")]).slice(0, k))
        return pa.concat_tables(found)

    return search


def _each(count: int) -> Column:
    """The numbers below a count."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query text best, with ``rank`` from 1 and ``score``.

    Scores weigh a word's count against the document's length, and rare words
    more, in whole numbers. Words are runs of letters, digits and characters
    outside ASCII; only A-Z are lower-cased. Equal scores are ranked by document
    id. Every row of ``queries`` is a query and every row of ``docs`` a
    document, also where ids repeat or are null. Texts without words, null ones
    included, find nothing and aren't found, nor are documents with a score of 0.

    Documents are dealt into shards, each searched by one task for a block of
    queries with the whole corpus's word weights. The best of all shards are
    merged.
    """
    asked = saved(queries.select(
        F.monotonically_increasing_id().alias("query"), F.col(query_col).alias("id"), _counted(query_text_col).alias("t")))
    terms = asked.select("query", F.explode(F.arrays_zip("t.terms", "t.counts")).alias("t")).select(
        "query", F.col("t.terms").alias("term"), F.col("t.counts").alias("n"))
    bit = F.xxhash64("term").bitwiseAND(F.lit(_FILTER_BITS - 1))
    parts = terms.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / _PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % _PART_BITS).alias("bits")).collect()  # at most 256 arrays of 4 kB

    index = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"), _counted(
        text_col, {r.part: bytes(r.bits) for r in parts}).alias("t")).select("row", "doc", "t.*").filter("size > 0"))
    n, total = index.agg(F.count("*"), F.sum("size")).first()
    if not n:
        n, total = 0, 1
    frequencies = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1))).cast("long")
    shards, blocks = n // SHARD_DOCUMENTS + 1, asked.count() // BLOCK_QUERIES + 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks).cast("long")).alias("block")
    weighted = terms.join(frequencies, "term").select(
        F.explode(_each(shards)).alias("shard"), block, "query", "term", "n", "df",
        weight.alias("weight"))
    norm = F.lit(25) + F.expr(f"(75 * size * {n}L) div {total}L")
    dealt = index.filter(F.size("terms") > 0).select(
        F.pmod(F.xxhash64("row"), F.lit(shards).cast("long")).alias("shard"), F.explode(_each(blocks)).alias("block"), "doc", norm.alias("norm"), "terms", "counts")
    doc_type = docs.schema[id_col].dataType
    found = dealt.groupBy("shard", "block").cogroup(weighted.groupBy("shard", "block")).applyInArrow(
        _shard_search(k, to_arrow_type(doc_type)), f"query long, doc {doc_type.simpleString()}, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc"))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "id"), "query").select(
        F.col("id").alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
