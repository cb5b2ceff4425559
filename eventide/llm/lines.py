"""Removing lines that repeat an earlier line of the corpus, exactly or but for a character or a few words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.shared import join_saved, saved, text_bytes
from eventide.sources.tables import read_table

# Shorter lines repeat another only if they equal it: one character more or less can make them say something else.
MIN_CHARS = 40

# Two lines may differ in one word for every so many words of the shorter one.
WORDS_PER_EDIT = 20

# One character added, left out or replaced changes up to four pairs of neighbouring characters, in both lines together,
# or up to three words, if it is a space.
_PAIR_CHANGES, _SPACE_CHANGES = 4, 3
# Bits of a token's hash that are kept, below the number of its line, and how often a variant without tokens is cut anew.
_TOKEN_BITS, _DEPTH = 44, 3
# How many numbers hold the marks of a line's words and of its pairs of characters.
_WORD_MARKS, _PAIR_MARKS = 4, 1

_LINES = "array<struct<pos:int,line:bigint>>"


def normal(line: str) -> str:
    """A line in lower case, with white space reduced to single spaces."""
    return " ".join(line.lower().split())


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, "u8").view("i8")


def _line_hashes(texts: pa.Array) -> pa.Array:
    """Position and hash of each line that isn't blank."""
    places, hashes, ends = [], [], [0]
    for text in texts:
        for place, line in enumerate(text.as_py().decode().split("\n")):
            if line := normal(line):
                places.append(place)
                hashes.append(xxh3_64_intdigest(line.encode()))
        ends.append(len(places))
    lines = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(_signed(hashes))], ["pos", "line"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread hashes of numbers."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def variant_hashes(tokens: np.ndarray, line: np.ndarray, changes: np.ndarray, salt: np.ndarray,
                   depth: int = _DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's variants, and the line of each; lines within the bound of changes share one.

    ``tokens`` are hashes of what the lines consist of, ``line`` the line of
    each, in order, and ``changes`` how many tokens two lines may not have in
    common. Tokens are dealt by hash into one more group than that. A variant is
    what is left of a line after deleting all groups but one, so at least one
    variant is free of changes. Repeated tokens of a line count as different
    ones. A variant without any token says nothing; then the line's tokens are
    dealt anew, and the variants of that deal take its place.
    """
    both = np.sort(line.astype("u8") << np.uint64(_TOKEN_BITS) | tokens >> np.uint64(64 - _TOKEN_BITS))
    at, first = np.arange(len(both)), np.ones(len(both), bool)
    first[1:] = both[1:] != both[:-1]
    repeat = at - np.maximum.accumulate(np.where(first, at, 0))
    line = (both >> np.uint64(_TOKEN_BITS)).astype("i8")
    own = _mixed((both & np.uint64((1 << _TOKEN_BITS) - 1)) + _mixed(repeat.astype("u8") + salt[line]))

    groups = changes + 1
    starts = np.cumsum(groups) - groups
    slot = starts[line] + (own % groups[line].astype("u8")).astype("i8")
    of_line = np.repeat(np.arange(len(groups)), groups)
    hashes = salt[of_line] + (np.arange(len(of_line)) - starts[of_line]).astype("u8")
    np.add.at(hashes, slot, _mixed(own))
    hashes = _mixed(hashes)
    empty = np.bincount(slot, minlength=len(of_line)) == 0
    if depth and empty.any():
        again = of_line[empty]
        begin, size = np.searchsorted(line, again), np.bincount(line, minlength=len(groups))[again]
        number = np.repeat(np.arange(len(again)), size)
        inside = np.arange(len(number)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
        more, lines = variant_hashes(both[inside] << np.uint64(64 - _TOKEN_BITS), number, changes[again], hashes[empty], depth - 1)
        return np.concatenate([hashes[~empty], more]), np.concatenate([of_line[~empty], again[lines]])
    return hashes, of_line


# A number for each byte at each of 64 places in a word.
_BYTES = _mixed(np.arange(1, 64 * 256 + 1, dtype="u8"))


def word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of normal lines that aren't blank, and the line of each word."""
    data = np.frombuffer("\n".join(lines).encode(), "u1")
    breaks = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], breaks + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    values = _BYTES[(place & 63) << 8 | data]
    values[breaks] = 0
    return _mixed(np.add.reduceat(values, starts)), np.concatenate([[0], np.cumsum(data[breaks] == 10)])


def _word_variants(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Variants of lines that may differ in words. The shorter line of a pair sets the bound, so a line can have several."""
    words, line = word_hashes(lines)
    sizes = np.bincount(line)
    least = np.maximum(1, -(-(sizes - WORDS_PER_EDIT + 1) // (WORDS_PER_EDIT + 1)))
    bounds = sizes // WORDS_PER_EDIT - least + 1
    which = np.repeat(np.arange(len(sizes)), bounds)
    edits = np.arange(len(which)) - np.repeat(np.cumsum(bounds) - bounds, bounds) + least[which]
    size = sizes[which]
    inside = np.arange(size.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - np.cumsum(size) + size, size)
    hashes, of_line = variant_hashes(words[inside], np.repeat(np.arange(len(which)), size),
                                     np.maximum(2 * edits, _SPACE_CHANGES), _mixed(edits.astype("u8")))
    return hashes, which[of_line]


def _character_pairs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring characters, and the line of each."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype("u8")
    line = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    inside = line[1:] == line[:-1]
    return _mixed(codes[:-1] << np.uint64(32) | codes[1:])[inside], line[1:][inside]


def _character_variants(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Variants of lines that may differ in one character."""
    return variant_hashes(*_character_pairs(lines), np.full(len(lines), _PAIR_CHANGES), np.zeros(len(lines), "u8"))


def _marks(tokens: np.ndarray, line: np.ndarray, count: int, numbers: int) -> pa.Array:
    """Per line some numbers of 32 fields of two bits. A token more or less changes one field, and no other."""
    marks, mixed = np.zeros(count * numbers, "u8"), _mixed(tokens)
    field = (mixed >> np.uint64(8)) % np.uint64(32 * numbers)
    np.bitwise_xor.at(marks, line * numbers + (field >> np.uint64(5)).astype("i8"),
                      (mixed % np.uint64(3) + np.uint64(1)) << (field & np.uint64(31)) * np.uint64(2))
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * numbers, pa.int32()), pa.array(marks.view("i8")))


def _marked(texts: pa.Array) -> pa.Array:
    """Words of each line, and the marks by which lines that differ too much are told apart without comparing them."""
    lines = texts.to_pylist()
    words, line = word_hashes(lines) if lines else (np.zeros(0, "u8"), np.zeros(0, "i8"))
    sizes = np.bincount(line, minlength=len(lines))
    short = _character_pairs([x if n <= WORDS_PER_EDIT else "" for x, n in zip(lines, sizes)])
    return pa.StructArray.from_arrays([
        pa.array(sizes, pa.int32()), _marks(words, line, len(lines), _WORD_MARKS),
        _marks(*short, len(lines), _PAIR_MARKS)], ["words", "of_words", "of_pairs"])


def _may_be_close(a: str, b: str) -> Column:
    """Whether the marks of two lines allow that they are close."""
    def changes(mark: str, numbers: int) -> Column:
        found = F.lit(0)
        for i in range(numbers):
            both = F.col(f"{a}.{mark}")[i].bitwiseXOR(F.col(f"{b}.{mark}")[i])
            found += F.bit_count(both.bitwiseOR(F.shiftrightunsigned(both, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        return found

    fewest, most = F.least(f"{a}.words", f"{b}.words"), F.greatest(f"{a}.words", f"{b}.words")
    allowed = F.greatest(2 * F.floor(fewest / WORDS_PER_EDIT), F.lit(_SPACE_CHANGES))
    return ((most <= WORDS_PER_EDIT) & (changes("of_pairs", _PAIR_MARKS) <= _PAIR_CHANGES)) | (
        (fewest >= WORDS_PER_EDIT) & (changes("of_words", _WORD_MARKS) <= allowed))


def _variants(min_chars: int):
    """A function that gives the variants of all lines that may repeat another one nearly, with the lines' hashes."""
    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size = set(), 0
        few, many, few_hashes, many_hashes = [], [], [], []

        def found() -> Iterator[pa.RecordBatch]:
            for lines, own, make in ((few, few_hashes, _character_variants), (many, many_hashes, _word_variants)):
                if lines:
                    hashes, of_line = make(lines)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view("i8")), pa.array(_signed(own)[of_line])], ["variant", "line"])
                    lines.clear()
                    own.clear()

        for batch in batches:
            for text in batch.column(0):
                for line in text.as_py().decode().lower().split("\n"):
                    words = line.split()
                    line = " ".join(words)
                    if len(line) < min_chars or (own := xxh3_64_intdigest(line.encode())) in seen:
                        continue
                    seen.add(own)
                    if len(words) <= WORDS_PER_EDIT:
                        few.append(line)
                        few_hashes.append(own)
                    if len(words) >= WORDS_PER_EDIT:
                        many.append(line)
                        many_hashes.append(own)
                    size += len(line)
                    if size > 250_000:
                        yield from found()
                        size = 0
                if len(seen) > 300_000:
                    seen.clear()
        yield from found()

    return variants


def within_words(a: list[str], b: list[str], most: int) -> bool:
    """Whether at most ``most`` words added, left out or replaced turn one line into the other."""
    def slide(i: int, diagonal: int) -> int:
        while i < len(a) and i + diagonal < len(b) and a[i] == b[i + diagonal]:
            i += 1
        return i

    goal = len(b) - len(a)
    reached = {0: slide(0, 0)}  # per diagonal, how much of a is matched with the edits so far
    for edits in range(most + 1):
        if reached.get(goal, -1) >= len(a):
            return True
        step = {}
        for d in range(-edits - 1, edits + 2):
            i = max(reached.get(d, -2) + 1, reached.get(d - 1, -2), reached.get(d + 1, -2) + 1)
            if i >= 0:
                step[d] = slide(min(i, len(a), len(b) - d), d)
        reached = step
    return False


def _texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The saved ``lines`` with their normal ``text``, found by ``doc`` and ``pos``."""
    @F.arrow_udf("string")
    def normalized(found: pa.Array) -> pa.Array:
        return pa.array((normal(line.as_py()) for line in found), pa.string())

    return join_saved(docs.select("doc", F.split("text", "\n").alias("lines")), lines, "doc").withColumn(
        "text", normalized(F.get("lines", F.col("pos")))).drop("lines").dropDuplicates(["line"])


def one_character_apart(a: str, b: str) -> bool:
    """Whether one character added, left out or replaced turns one of two different lines into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    low, high = 0, min(len(a), len(b))
    while low < high:  # the longest start that both have
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return a[low + (len(a) >= len(b)):] == b[low + (len(b) >= len(a)):]


def _near_repeats(docs: DataFrame, firsts: DataFrame, min_chars: int) -> DataFrame:
    """Distinct lines for which an earlier line differs in one character, or one word for every WORDS_PER_EDIT.

    Lines meet on equal variants, and the edit distance of those that met is
    checked. Most are close to the earliest line that they meet. Only the others
    are compared with all earlier ones.
    """
    variants = saved(docs.select(text_bytes("text").alias("text")).mapInArrow(_variants(min_chars), "variant bigint, line bigint"))
    shared = saved(variants.groupBy("variant").agg(F.min("line").alias("least"), F.max("line").alias("most")).filter(
        "least < most").select("variant"))
    met = saved(join_saved(variants, shared, "variant", "left_semi").distinct())
    active = saved(firsts.join(met.select("line").distinct(), "line").select("line", "at", "at.doc", "at.pos"))
    marked = F.arrow_udf(_marked, "struct<words:int,of_words:array<bigint>,of_pairs:array<bigint>>")
    texts = saved(_texts(docs, active).select("line", "at", "text", marked("text").alias("mark")))

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array) -> pa.Array:
        def near(x: str, y: str) -> bool:
            if one_character_apart(x, y):
                return True
            x, y = x.split(" "), y.split(" ")
            return within_words(x, y, min(len(x), len(y)) // WORDS_PER_EDIT)
        return pa.array([near(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())

    def confirmed(pairs: DataFrame) -> DataFrame:
        earlier = texts.select(F.col("line").alias("earlier"), F.col("text").alias("other"))
        return pairs.distinct().join(earlier, "earlier").join(texts.select("line", "text"), "line").filter(
            close("text", "other")).select("line").distinct()

    placed = met.join(texts.select("line", "at", "mark"), "line")
    first = placed.groupBy("variant").agg(F.min(F.struct("at", "line")).alias("first")).select(
        "variant", F.col("first.line").alias("earlier"))
    found = saved(confirmed(placed.join(first, "variant").filter("line <> earlier").select("line", "earlier")))
    rest = join_saved(placed, found, "line", "left_anti").alias("r")
    pairs = rest.join(placed.alias("e"), "variant").filter((F.col("e.at") < F.col("r.at")) & _may_be_close("r.mark", "e.mark"))
    return found.union(confirmed(pairs.select("r.line", F.col("e.line").alias("earlier"))))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Positions of repeated lines: ``doc`` and the array ``repeats``, for documents that have any.

    ``docs`` has ``doc`` (an identifier of the row), ``id`` (decides which line
    is earlier, with nulls first) and ``text``.
    """
    @F.arrow_udf(_LINES)
    def hashes(texts: pa.Array) -> pa.Array:
        return _line_hashes(texts)

    lines = docs.select("id", "doc", F.explode(hashes(text_bytes("text"))).alias("l"))
    lines = saved(lines.select(F.struct("id", "doc", "l.pos").alias("at"), "l.line"))
    firsts = saved(lines.groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("n")))
    near = saved(_near_repeats(docs, firsts, min_chars))
    known = firsts.filter("n > 1").select("line", F.col("at").alias("first"))
    exact = join_saved(lines.select("line", "at"), known, "line").filter("at <> first").select("at")
    repeats = exact.union(join_saved(lines.select("line", "at"), near, "line").select("at"))
    return repeats.groupBy("at.doc").agg(F.collect_set("at.pos").alias("repeats"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that repeat an earlier one, and with ``repeats``, the removed positions.

    Lines are compared in lower case and with single spaces. One repeats
    another if at most one character was added, left out or replaced, or at most
    one word for every WORDS_PER_EDIT words of the shorter line. The earliest of
    the corpus stays: that of the smallest id, then the topmost. A line goes if
    any earlier line is so close, also one that went itself. Lines
    of fewer than ``min_chars`` characters go only if they equal an earlier one,
    and blank lines stay. All other columns pass through; a null text stays
    null, and a text of which nothing is left is empty. Rows that repeat both id
    and text are one document and keep the same lines.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(row.alias("row"), F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    repeats = saved(repeated_lines(keyed.select("id", "doc", "text"), min_chars))
    joined = join_saved(keyed.select("row", "doc"), repeats, "doc", "left")
    text = F.col("row")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("repeats", i)), "\n")
    text = F.when(F.col("repeats").isNull(), text).otherwise(kept)
    return joined.select(F.col("row").withField(f"`{text_col}`", text).alias("row"),
                         F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its text without repeated lines, and how many lines went."""
    docs = without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("row.doc_id", "row.text", F.size("repeats").cast("long").alias("n_removed"))
