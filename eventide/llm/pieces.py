"""Encoding texts into the pieces of a SentencePiece pair-merge model, with each piece's place in the text, and decoding."""

from __future__ import annotations

import codecs
import functools
import heapq
import itertools
import os
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from eventide.llm.shared import text_bytes
from eventide.sources.tables import read_table

# The character that stands for a space in pieces.
_SPACE = "▁"
# Ways to cut a text, finest first: into words and punctuation with the spaces before them, into words alone, or not at all.
_CUTS = [regex.compile(p, regex.DOTALL) for p in (
    rf"{_SPACE}*(?:\p{{L}}+|[^\p{{L}}{_SPACE}]+)|{_SPACE}+", f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", ".+")]
# Distinct words whose pieces a worker remembers, the first it meets, and the longest of them.
_REMEMBERED, _LONGEST = 300_000, 60

# A byte that isn't part of a character becomes one replacement character.
codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def _utf8_sizes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (codes > 0x7F).astype("i4") + (codes > 0x7FF) + (codes > 0xFFFF)


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a model's compiled character map.

    The map is a double-array trie over UTF-8 bytes, followed by the texts that
    its values point to, each ended by a zero byte. All labels below a node are
    tried at once, for all keys of one length.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4:4 + size], "<u4"), compiled[4 + size:]
    labels = np.arange(1, 256, dtype="u4")

    def below(nodes: np.ndarray) -> np.ndarray:
        return nodes ^ (units[nodes] >> 10 << ((units[nodes] & 512) >> 6))

    found, keys, bases = {}, [b""], below(np.zeros(1, "u4"))
    while keys:  # one more byte each time
        places = bases[:, None] ^ labels
        places[places >= len(units)] = 0
        above, label = np.nonzero((units[places] & np.uint32(0x800000FF)) == labels)
        nodes = places[above, label]
        keys, bases = [keys[i] + bytes([x + 1]) for i, x in zip(above.tolist(), label.tolist())], below(nodes)
        for i in np.flatnonzero(units[nodes] >> 8 & 1).tolist():
            at = int(units[bases[i]]) & 0x7FFFFFFF
            found[keys[i].decode()] = texts[at:texts.index(0, at)].decode()
    return found


class PieceModel:
    """Normalises, encodes and decodes as the model's own library does, without sampling.

    Texts are cut where no piece of the model goes on, and each distinct word
    is merged once and remembered.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds, rules = ModelProto.SentencePiece, proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.trainer_spec.treat_whitespace_as_suffix \
                or not rules.escape_whitespaces \
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("needs a pair-merge model with spaces before words and without pieces defined by users")
        self.prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.map = character_map(rules.precompiled_charsmap)
        self.longest: dict[str, int] = {}
        for key in self.map:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.costs = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.end = next((i for i, p in enumerate(proto.pieces) if p.piece == proto.trainer_spec.eos_piece), -1)
        self.words = next(cut for cut in _CUTS if all(map(cut.fullmatch, self.ids)))
        self.surfaces = [p.piece.replace(_SPACE, " ").encode() if p.type == kinds.NORMAL
                         else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                         else proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b""
                         for p in proto.pieces]
        self.controls = {i for i, p in enumerate(proto.pieces) if p.type == kinds.CONTROL}
        self.spaced = {i for p, i in self.ids.items() if p.startswith(_SPACE)}
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normal text, and the byte of the given text at which each of its characters, and its end, stand.

        At each place the longest entry of the character map applies; a
        character without one stays. Extra spaces go if the model says so.
        """
        if not text:
            return "", np.zeros(1, "i4")
        if not self.map and not self.trim:
            ends = np.cumsum(_utf8_sizes(text), dtype="i4")
            start = np.zeros(1 + self.prefix, "i4")
            return _SPACE * self.prefix + text.replace(" ", _SPACE), np.concatenate([start, ends])
        at = np.concatenate([np.zeros(1, "i4"), np.cumsum(_utf8_sizes(text), dtype="i4")]).tolist()
        out, places, i, after_space = [], [], 0, self.trim
        while i < len(text):
            size = next((n for n in range(self.longest.get(text[i], 0), 0, -1) if text[i:i + n] in self.map), 0)
            new = self.map[text[i:i + size]] if size else text[i]
            if after_space:
                new = new.lstrip(" ")
            if new:
                if not out and self.prefix:
                    out.append(_SPACE)
                    places.append(at[i])
                out += new.replace(" ", _SPACE)
                places += [at[i]] * len(new)
                after_space = self.trim and new[-1] == " "
            i += size or 1
        end = at[-1]
        while self.trim and out and out[-1] == _SPACE:
            out.pop()
            end = places.pop()
        return "".join(out), np.array([*places, end], "i4")

    def _merged_short(self, word: str) -> list[str]:
        """A short word's pieces after all merges, the best pair first, then the leftmost."""
        symbols, cost, never = list(word), self.costs.get, float("inf")
        costs = [cost(a + b, never) for a, b in zip(word, word[1:])]
        while costs and (least := min(costs)) < never:
            i = costs.index(least)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = cost(symbols[i - 1] + symbols[i], never)
            if i < len(costs):
                costs[i] = cost(symbols[i] + symbols[i + 1], never)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        """The same for any word: a heap gives the next pair, a linked list its neighbours."""
        symbols: list[str | None] = list(word)
        n, cost = len(symbols), self.costs.get
        heap = [(c, i, a + b) for i, (a, b) in enumerate(zip(word, word[1:])) if (c := cost(a + b)) is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or len(symbols[i]) + len(symbols[j]) != len(joined):
                continue  # one side was merged meanwhile
            symbols[i], symbols[j] = joined, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (c := cost(joined + symbols[k])) is not None:
                    heapq.heappush(heap, (c, i, joined + symbols[k]))
            h = before[i]
            if h >= 0 and (c := cost(symbols[h] + joined)) is not None:
                heapq.heappush(heap, (c, h, symbols[h] + joined))
        return [s for s in symbols if s is not None]

    def _encoded(self, word: str) -> bytes:
        """Pairs of piece id and number of characters; of a character's bytes only the last has its length."""
        pairs = []
        for piece in self._merged_short(word) if len(word) <= _LONGEST else self._merged_long(word):
            if piece in self.ids:
                pairs += self.ids[piece], len(piece)
            elif self.bytes:
                pairs += [x for b in piece.encode() for x in (self.bytes[b], 0)]
                pairs[-1] = len(piece)
            else:
                pairs += self.unknown, len(piece)
        return array("i", pairs).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and the bytes of the text between them: one more than there are pieces."""
        plain, places = self.normalise(text)
        words, known, parts = self.words.findall(plain), self.known, []
        for word in words:
            pairs = known.get(word)
            if pairs is None:
                pairs = self._encoded(word)
                if len(word) <= _LONGEST and len(known) < _REMEMBERED:
                    known[word] = pairs
            parts.append(pairs)
        pairs = np.frombuffer(b"".join(parts), "i4").reshape(-1, 2)
        return pairs[:, 0], places[np.concatenate([np.zeros(1, "i8"), np.cumsum(pairs[:, 1])])]

    def decode(self, ids: list[int]) -> str:
        """The text of pieces, without the space that encoding puts before the first word."""
        spaces = 0
        for i in ids if self.prefix or self.trim else ():
            spaces += i in self.spaced
            if self.surfaces[i] and not (self.trim and i in self.spaced and self.surfaces[i] == b" "):
                break
        if self.controls.isdisjoint(ids[:-1]):
            return b"".join(map(self.surfaces.__getitem__, ids))[spaces:].decode("utf-8", "each_byte")
        # Bytes on both sides of a control piece don't make up a character.
        runs = (b"".join(map(self.surfaces.__getitem__, run)) for _, run in itertools.groupby(ids, self.controls.__contains__))
        return "".join(run.decode("utf-8", "each_byte") for run in runs)[spaces:]


@functools.lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_pieces(text: str | Column, model_file: str, add_end: bool = False) -> Column:
    """A text's pieces as a struct of two arrays: their ``ids``, and the ``cuts`` between them.

    Piece i covers the bytes from ``cuts[i]`` to ``cuts[i + 1]`` of the text in
    UTF-8, so there is one more cut than there are pieces. A piece covers no
    byte if normalising added it, if it is the end id, or if it is one of a
    character's bytes but the last. Null and empty texts have no pieces but the
    end id, if that is added.

    The model is read once, where the query is built, and travels with it.
    """
    data = _read(model_file)

    @F.arrow_udf("struct<ids:array<int>,cuts:array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        model, ids, cuts, id_ends, cut_ends = _model(data), bytearray(), bytearray(), [0], [0]
        end = np.array([model.end] * add_end, "i4").tobytes()
        for text in texts:
            found, places = model.encode(text.as_py().decode("utf-8", "each_byte"))
            ids += found.tobytes() + end
            cuts += places.tobytes() + (places[-1:].tobytes() if add_end else b"")
            id_ends.append(id_ends[-1] + len(found) + add_end)
            cut_ends.append(cut_ends[-1] + len(places) + add_end)
        arrays = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(numbers, "i4")))
                  for ends, numbers in ((id_ends, ids), (cut_ends, cuts))]
        return pa.StructArray.from_arrays(arrays, ["ids", "cuts"])

    return encode(text_bytes(text))


def piece_spans(encoded: Column) -> Column:
    """Encoded pieces one by one: an array of ``id``, ``first`` byte and the byte ``after`` the last."""
    return F.transform(encoded["ids"], lambda piece, i: F.struct(
        piece.alias("id"), encoded["cuts"][i].alias("first"), encoded["cuts"][i + 1].alias("after")))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that an array of piece ids stands for; null for null."""
    data = _read(model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        model = _model(data)
        return pa.array((None if row is None else model.decode(row) for row in (r.as_py() for r in rows)), pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, tables: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Per document the number and digest of its piece ids, end id included, and the digest of the text they decode to."""
    model = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables, "documents").select("doc_id", encode_pieces("text", model, add_end=True)["ids"].alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), model), 256).alias("decoded_sha256"))
