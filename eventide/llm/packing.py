"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.shared import saved, text_bytes
from eventide.sources.tables import read_table

# Distinct words whose ids a task remembers; it starts afresh beyond them.
_REMEMBERED = 700_000
# Pieces that one task packs. Padding hardly falls with more.
_GROUP_PIECES = 50_000


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(vocabulary)


class WordIds:
    """Token ids of texts under a vocabulary that drops white space, so that words encode one by one.

    Ids are kept as little-endian unsigned 32-bit bytes. New words of a batch
    are encoded in one call, with a special string between them.
    """

    def __init__(self, vocabulary: bytes):
        self.tokenizer = _tokenizer(vocabulary)
        self.special, self.mark = min((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self.ids: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if b"<|" not in w]
        for word in set(words).difference(plain):
            self.ids[word] = self._encode(word.decode()).tobytes()
        for start in range(0, len(plain), 10_000):
            part = plain[start:start + 10_000]
            ids = self._encode(self.special.join([*(w.decode() for w in part), ""]))
            ends, data, begin = np.flatnonzero(ids == self.mark).tolist(), ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.ids[word] = data[4 * begin:4 * end]
                begin = end + 1

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        # The vocabulary ignores case but in special strings, and lower-casing A-Z first leaves fewer distinct words.
        split = [t.lower().split() if b"<|" not in t else [w if b"<|" in w else w.lower() for w in t.split()] for t in texts]
        if len(self.ids) > _REMEMBERED:
            self.ids.clear()
        self._learn(list(set().union(*split).difference(self.ids)))
        for words in split:
            yield b"".join(map(self.ids.__getitem__, words))


def cut_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                  window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut the ids into full windows and one rest.

    Returns per piece ``id_col``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens``. A null or empty text is one piece that holds only the end id.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    end = end_id.to_bytes(4, "little")
    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                       ("doc_tokens", pa.int64())])

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordIds(vocabulary)  # its words are forgotten when the task ends, as the worker lives on
        for texts in batches:
            starts, lengths, sums, totals, offsets = [], [], [], [], [0]
            for first in range(0, len(texts), 500):
                for ids in encoder.encode(texts[first:first + 500].to_pylist()):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        part = ids[4 * start:4 * (start + window)]
                        starts.append(start)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
                        totals.append(total)
                    offsets.append(len(starts))
            columns = [pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals)]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=[*piece]))

    return docs.select(F.col(id_col), F.explode(cut(text_bytes(text_col))).alias("piece")).select(id_col, "piece.*")


def best_fit(lengths: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """Put pieces, longest first, into the open window that they fill best.

    A segment tree over remaining capacities holds in each node how many open
    windows lie below it; a search finds the smallest capacity that suffices.
    Returns the window and the offset of each piece.
    """
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)
    open_windows: dict[int, list[int]] = defaultdict(list)
    at, offset, windows = [0] * len(lengths), [0] * len(lengths), 0

    def add(capacity: int, change: int) -> None:
        node = capacity + leaves
        while node:
            tree[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        node = need + leaves
        while node and not tree[node]:
            while node & 1:  # nothing at this capacity or, from here, to its right
                node >>= 1
            node = node + 1 if node else 0
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            capacity = node - leaves
            at[i] = open_windows[capacity].pop()
            add(capacity, -1)
        else:
            capacity, at[i], windows = window, windows, windows + 1
        offset[i] = window - capacity
        if capacity > need:
            open_windows[capacity - need].append(at[i])
            add(capacity - need, 1)
    return at, offset


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to saved pieces of at most ``window`` tokens.

    Pieces are dealt by hash into groups of about 50,000, each packed by one
    task, so padding stays low while no task sees the whole corpus. Columns
    other than ``length`` pass through.
    """
    groups = pieces.count() // _GROUP_PIECES + 1
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in columns])  # a repeated run packs alike
        group, table = table["pack_group"][0].as_py(), table.select(columns)
        at, offset = best_fit(table["length"].to_numpy(), window)
        sequence = pa.array(np.array(at, "int64") * groups + group)
        return table.append_column("sequence_id", sequence).append_column("offset", pa.array(offset, pa.int64()))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary_dir: str | None = None, window: int = 2048) -> DataFrame:
    """Cut and pack the texts of ``docs`` (columns ``doc_id`` and ``text``; others are ignored)."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    pieces = cut_documents(docs, os.path.join(folder, "word_bpe_49k.json"), window=window)
    return pack_pieces(saved(pieces), window)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, tables, "documents"))
