"""Finding benchmark passages in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import text_bytes, words
from eventide.sources.tables import read_table

# Benchmark text that one pass over the documents searches for. Its tables take about 50 times as much memory.
_PASS_BYTES = 4_000_000

_HITS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


class PassageSearch:
    """Wu-Manber search for many word sequences at once, with words as the alphabet.

    Sequences of one length share a table that tells, for the two words at the
    end of the current window, how far the window can move on without missing
    one. Where it can't move, the sequences that end in these two words and
    begin with the window's first word are compared with it.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        # Equal words are one object, and sequences are places in their items, so that tables stay small.
        known: dict[bytes, bytes] = {}
        by_length: dict[int, list[tuple[str | None, list[bytes]]]] = defaultdict(list)
        for item, text in items:
            found = [known.setdefault(w, w) for w in words(text)]
            if found:
                by_length[min(window, len(found))].append((item, found))
        self.tables = []
        for size, texts in by_length.items():
            block = min(2, size)
            moves: dict[tuple, int] = {}
            ends: dict[tuple, list] = defaultdict(list)
            for owner, text in texts:
                for end in range(block, len(text) + 1):
                    # Sequences end at every word from the size-th on; earlier words lie before the first end.
                    key = tuple(text[end - block:end])
                    moves[key] = min(moves.get(key, size), max(0, size - end))
                    if end >= size:
                        ends[*key, text[end - size]].append((owner, text, end - size))
            self.tables.append((size, block, moves, dict(ends)))

    def find(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged spans of words (first, last) inside occurrences, and the items they come from."""
        hits, items = [], set()
        for size, block, moves, ends in self.tables:
            end, furthest = size, size - block + 1
            while end <= len(found):
                key = tuple(found[end - block:end])
                move = moves.get(key, furthest)
                if not move:
                    start = end - size
                    same = {owner for owner, text, at in ends.get((*key, found[start]), ())
                            if text[at:at + size] == found[start:end]}
                    if same:
                        hits.append((start, end - 1))
                        items |= same
                    move = 1
                end += move
        spans: list[tuple[int, int]] = []
        for first, last in sorted(hits):
            if spans and first <= spans[-1][1] + 1:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
        return spans, items


def _search(text: Column, items: list[tuple[str | None, bytes]], window: int) -> Column:
    fields = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    @F.arrow_udf(_HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = PassageSearch(items, window)  # once a task
        for texts in batches:
            rows = []
            for text in texts:
                found = words(text.as_py())
                spans, owners = passages.find(found)
                rows.append({"n_words": len(found), "spans": [{"first": a, "last": b} for a, b in spans],
                             "items": sorted(x for x in owners if x is not None)})
            table = pa.array(rows, fields)
            yield pa.StructArray.from_arrays([table.field("n_words"), table.field("spans"), table.field("items")],
                                             ["n_words", "spans", "items"])

    return search(text_bytes(text))


def _merge(a: Column, b: Column) -> Column:
    """Both passes' spans side by side, overlapping ones joined, and all their items."""
    def join(spans: Column, span: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when((F.size(spans) > 0) & (span["first"] <= F.try_element_at(spans, F.lit(-1))["last"] + 1),
                      F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(spans, F.array(span)))

    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    return F.struct(a["n_words"].alias("n_words"),
                    F.aggregate(spans, F.slice(spans, 1, 0), join).alias("spans"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def benchmark_hits(text: str | Column, benchmark: DataFrame, window: int = 13, item_col: str = "item_id",
                   text_col: str = "text", pass_bytes: int = _PASS_BYTES) -> Column:
    """Where a text repeats ``window`` consecutive words of a benchmark item.

    Gives a struct: ``n_words`` of the text, ``spans`` of its words (first and
    last, from 0) inside occurrences, and the ``items`` as sorted strings. An
    item of fewer words counts as one sequence, one without words as none. A
    null text has no words; a null item id marks words but isn't listed.

    Benchmark items are read here, in parts of about ``pass_bytes``, and each
    part is searched for in a pass of its own.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), text_bytes(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // pass_bytes + 1
    hits = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found = _search(text, [(r.item, bytes(r.text)) for r in rows], window)
        hits = found if hits is None else _merge(hits, found)
    return hits


def hit_words(hits: Column) -> Column:
    """Words inside occurrences."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of a text's words stand in benchmark passages."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that don't repeat the benchmark, with their own columns only."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    hits = docs.select(row, benchmark_hits(F.col(text_col), benchmark).alias("hits"))
    return hits.filter(~is_contaminated(F.col("hits"))).select("row.*")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the words and benchmark items found in it, and whether it counts as contaminated."""
    docs = read_table(spark, tables, "documents")
    hits = F.col("hits")
    found = docs.select("doc_id", benchmark_hits("text", read_table(spark, tables, "benchmark")).alias("hits"))
    return found.select(
        "doc_id", "hits.n_words", hit_words(hits).alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), is_contaminated(hits).alias("contaminated"))
