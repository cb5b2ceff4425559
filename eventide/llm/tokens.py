"""Token counts of texts under a byte-level pair-merge vocabulary, without producing token ids."""

from __future__ import annotations

import functools
import heapq
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from eventide.llm.shared import text_bytes
from eventide.sources.tables import read_table

# How byte-level vocabularies cut a text before merging, as their files' pre-tokenizer does.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Scripts past Cyrillic, where Unicode versions of two libraries can differ on a character's class.
_LATER_SCRIPTS = regex.compile("[԰-\U0010ffff]")
# Distinct pieces whose counts a worker remembers; it starts afresh beyond them.
_REMEMBERED = 1_500_000


def _byte_symbols() -> list[str]:
    """The printable symbol that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairMerges:
    """Counts tokens by merging adjacent symbols, lowest rank first.

    A text's pieces repeat, so each distinct piece is merged once and its count
    remembered. Special strings of the vocabulary count as one token each.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("token counts need a byte-level pair-merge vocabulary")
        pairs = (p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"])
        self.ranks = {tuple(p): rank for rank, p in enumerate(pairs)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.symbols = _byte_symbols()
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.same_class: dict[str, bool] = {}
        self.counts: dict[str, int] = {}

    def merged(self, symbols: list[str | None]) -> int:
        """Symbols left after all merges: a heap gives the next pair, a linked list its neighbours."""
        n = left = len(symbols)
        rank = self.ranks.get
        heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or rank((symbols[i], symbols[j])) != r:
                continue  # one side was merged meanwhile
            symbols[i] = joined = symbols[i] + symbols[j]
            symbols[j] = None
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank((joined, symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := rank((symbols[h], joined))) is not None:
                heapq.heappush(heap, (r, h))
        return left

    def _agree(self, char: str) -> bool:
        """Whether the pattern above and the tokenizer library put a character in the same class."""
        if char not in self.same_class:
            probe = f"a{char}1{char}!{char}"
            self.same_class[char] = [m.span() for m in _PIECES.finditer(probe)] == [
                span for _, span in self.library.pre_tokenize_str(probe)]
        return self.same_class[char]

    def _count_plain(self, text: str) -> int:
        if not text.isascii() and not all(map(self._agree, set(_LATER_SCRIPTS.findall(text)))):
            return sum(self.merged(list(piece)) for piece, _ in self.library.pre_tokenize_str(text))
        pieces, counts = _PIECES.findall(text), self.counts
        try:
            return sum(map(counts.__getitem__, pieces))
        except KeyError:
            if len(counts) > _REMEMBERED:
                counts.clear()
            for piece in pieces:
                if piece not in counts:
                    counts[piece] = self.merged([self.symbols[b] for b in piece.encode()])
            return sum(map(counts.__getitem__, pieces))

    def count(self, text: str) -> int:
        for i, special in enumerate(self.special):
            if special in text:
                parts = text.split(special)
                rest = PairMerges.__new__(PairMerges)
                rest.__dict__ = {**self.__dict__, "special": self.special[i + 1:]}
                return len(parts) - 1 + sum(map(rest.count, parts))
        return self._count_plain(text)


@functools.lru_cache(maxsize=2)
def _merges(vocabulary: bytes) -> PairMerges:
    return PairMerges(vocabulary)


def token_count(text: str | Column, vocabulary_file: str) -> Column:
    """Tokens of a text, as the vocabulary's own tokenizer gives them; null and empty texts have none.

    The vocabulary is read once, where the query is built, and travels with it.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        merges = _merges(vocabulary)
        return pa.array((merges.count(t.as_py().decode()) for t in texts), pa.int64())

    return count(text_bytes(text))


def document_token_counts(spark: SparkSession, tables: str, vocabulary_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether they exceed a context of ``limit`` tokens."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables, "documents")
    return docs.select(
        "doc_id", F.octet_length(text_bytes("text")).cast("long").alias("n_bytes"),
        token_count("text", os.path.join(folder, "byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
