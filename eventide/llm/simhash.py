"""Near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.shared import join_saved, saved, text_bytes
from eventide.sources.tables import read_table

# Fingerprints that agree on half their bits are compared directly while they are at most this many.
_DIRECT = 2_048
_HASH = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash over runs of ``shingle`` words, repeats included; 0 for a text without words.

    Words are split at ASCII white space, with A-Z in lower case. A shorter
    text is one run.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(shingle)))) if len(found) > shingle else [b" ".join(found)]
    hashes = np.fromiter(map(_HASH, runs), "<u8")
    ones = np.zeros(64, "int64")
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int32")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: str | Column, shingle: int = 3) -> Column:
    """The fingerprint of a text as a signed 64-bit integer; null as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), shingle) for t in texts)
        return pa.array(np.fromiter(found, "u8", len(texts)).view("i8"))

    return fingerprints(text_bytes(text))


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows under the same key whose fingerprints differ in 1 to ``radius`` bits; ``keys`` must be sorted.

    The fingerprints are stored as 64 bit planes, 64 rows to a machine word. One
    step compares every row with the row ``shift`` places further on: each plane
    adds its differences to bitwise counters with carry-save addition, and a
    word is given up once all of its 64 distances exceed the radius.
    """
    rows, width = len(keys), int(radius).bit_length()
    if rows < 2:
        return
    bits = np.unpackbits(prints.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    bits = np.pad(bits, ((0, -rows % 64 + 64), (0, 0)))
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")

    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    ends = np.repeat(first + counts, counts)
    places = np.arange(rows)
    for shift in range(1, int(counts.max())):
        asked = np.zeros(planes.shape[1] * 64 - 64, "u1")
        asked[:rows] = places + shift < ends
        open_ = np.packbits(asked, bitorder="little").view("<u8")
        words = np.flatnonzero(open_)
        open_ = open_[words]
        step, by = divmod(shift, 64)
        counters = [np.zeros(len(words), "<u8") for _ in range(width)]
        for done in range(0, 64, 8):
            for plane in planes[done:done + 8]:
                far = plane[np.minimum(words + step, len(plane) - 1)]
                if by:
                    far = far >> np.uint64(by) | plane[np.minimum(words + step + 1, len(plane) - 1)] << np.uint64(64 - by)
                carry = plane[words] ^ far
                for i, counter in enumerate(counters):
                    counters[i], carry = counter ^ carry, counter & carry
                open_ &= ~carry  # more than the counters hold
            over = _above(counters, radius)
            alive = np.flatnonzero(open_ & ~over)
            if len(alive) < len(words):
                words, open_, counters = words[alive], open_[alive], [c[alive] for c in counters]
            if not len(words):
                break
        if len(words):
            close = open_ & ~_above(counters, radius)
            found = np.unpackbits(close.view("u1").reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(found)
            left = words[word] * 64 + bit
            yield left, left + shift


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the bitwise counters, lowest bit first, hold more than ``radius``."""
    above = np.zeros_like(counters[0])
    for i, counter in enumerate(counters):
        above = counter & above if radius >> i & 1 else counter | above
    return above


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between sorted rows (bucket, fingerprint) that join what the links before don't join already."""
    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        root = np.arange(len(keys))
        a, b = [], []
        for left, right in close_pairs(keys, prints, radius):
            apart = root[left] != root[right]
            for i, j in zip(left[apart].tolist(), right[apart].tolist()):
                x, y = i, j
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    a.append(i)
                    b.append(j)
            while (root[root] != root).any():
                root = root[root]
        return pa.RecordBatch.from_arrays([pa.array(prints[a].view("i8")), pa.array(prints[b].view("i8"))], ["a", "b"])

    keys, prints = np.empty(0, "i8"), np.empty(0, "<u8")
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view("<u8")])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:  # the last bucket may go on in the next batch
            yield linked(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield linked(keys, prints)


def _buckets(value: Column, parts: int, kept: int, within: Column) -> Column:
    """A bucket for each choice of ``kept`` out of ``parts`` slices of a fingerprint, by the bits in them."""
    bounds = [i * 64 // parts for i in range(parts + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(parts), kept)):
        mask = sum((1 << bounds[i + 1]) - (1 << bounds[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(within, F.lit(n), value.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that differ in at most ``radius`` bits.

    Two such fingerprints agree in all but ``radius`` slices, however they are
    sliced. So each is put into a bucket for every choice of half of
    2 * radius slices, and only buckets are compared. Large buckets are divided
    once more in the same way, over narrower slices. Links that add nothing to
    what a bucket already joins are left out, so components are whole and links
    stay few.
    """
    value = F.col("print")
    rows = prints.select("print", F.explode(_buckets(value, 2 * radius, radius, F.lit(0))).alias("bucket"))
    sizes = rows.groupBy("bucket").count().filter("count > 1")
    finer = _buckets(value, 4 * radius, 3 * radius, F.col("bucket"))
    dealt = rows.join(sizes, "bucket").select(
        F.explode(F.when(F.col("count") <= _DIRECT, F.array("bucket")).otherwise(finer)).alias("bucket"), "print")
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket", "print")
    return dealt.mapInArrow(partial(_links, radius=radius), "a bigint, b bigint").distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    around = links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    Rounds of the two steps above turn every component into a star around its
    smallest node, in about as many rounds as the logarithm of its length. Each
    round's links are written to the checkpoint folder.
    """
    state = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        state = saved(_link_smaller(_link_larger(state)))
    roots = state.select("b", "b").distinct()
    return state.union(roots).toDF("node", "root")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """Per row its ``id``, ``doc`` (a hash of id and text), fingerprint ``print``, and its group's ``first`` id and doc."""
    prints = saved(docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                               simhash(text_col, shingle).alias("print")))
    distinct = prints.groupBy("print").agg(F.min(F.struct("id", "doc")).alias("first"))
    roots = components(fingerprint_links(distinct.select("print"), radius))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(rooted.select("print", "root").join(smallest, "root").drop("root"), "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """Per document its ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links. Texts
    without words, null ones included, share the fingerprint zero. Rows that
    repeat an id are linked like any others, and a null id counts as smallest.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                            radius: int = 2) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, with all its columns.

    Rows that repeat both id and text are one document and stay together.
    """
    groups = _grouped(docs, id_col, text_col, shingle, radius)
    kept = saved(groups.filter(F.col("doc") == F.col("first.doc")).select("doc").distinct())
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return join_saved(docs.select(row, F.xxhash64(id_col, text_col).alias("doc")), kept, "doc", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents: runs of three words, at most two differing bits."""
    return near_duplicates(read_table(spark, tables, "documents"))
