"""Document fingerprints that tell how much two versions of a text have in common.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs. Each
paragraph's digest is combined by exclusive or into three cells. In the
difference of two sketches, which is the exclusive or of their cells, the common
paragraphs cancel out. A cell that is left with one digest gives it away, and
taking that digest out of its other cells frees further ones.

All of it is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch has three rows of 8 cells. Three bits of a digest choose its cell in each row.
ROWS, ROW_BITS = 3, 3
CELLS = ROWS << ROW_BITS
# A digest holds 44 bits of a paragraph's hash and, below them, 20 bits that follow from these.
_CHECK_BITS = 20
_CHECK_MASK = (1 << _CHECK_BITS) - 1
# Digests that one sketch of a larger set of sketches gets on average, and the most sketches in a set.
_SHARE, _MOST_SKETCHES = 5, 100
_ROUNDS = 12


def _check(value: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(value, _CHECK_BITS)).bitwiseAND(F.lit(_CHECK_MASK))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs, in which sentences count apart; none for null or empty."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), r"[.!?\n]\s*"), lambda p: p != "")
    hashes = F.transform(parts, lambda p: F.shiftleft(F.xxhash64(p), _CHECK_BITS))
    return F.array_distinct(F.transform(hashes, lambda h: h.bitwiseOR(_check(h))))


def _places(attempt: int) -> Column:
    """Per cell the digest's bits that choose it, as their mask and value; each attempt uses other bits."""
    low = _CHECK_BITS + attempt * ROWS * ROW_BITS
    return F.array(*(F.struct(F.lit(((1 << ROW_BITS) - 1) << low + row * ROW_BITS).cast("long").alias("mask"),
                              F.lit(cell << low + row * ROW_BITS).cast("long").alias("value"))
                     for row in range(ROWS) for cell in range(1 << ROW_BITS)))


def _combined(cell: Column, place: Column, digests: Column) -> Column:
    """A cell after the digests that belong there went in or, if they were inside, out."""
    return F.aggregate(digests, cell, lambda c, d: F.when(
        d.bitwiseAND(place["mask"]) == place["value"], c.bitwiseXOR(d)).otherwise(c))


def sketch(digests: Column, attempt: int = 0) -> Column:
    """The cells of a sketch, as an array of long integers."""
    return F.transform(_places(attempt), lambda place: _combined(F.lit(0).cast("long"), place, digests))


def fingerprint(cells: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits a cell."""
    return F.array_join(F.transform(cells, lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")


def _recovered(difference: Column, attempt: int = 0) -> Column:
    """How many digests the difference of two sketches holds; null if some can't be told apart."""
    def peel(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(state["cells"], lambda c, i: (c != 0) & (
            c.bitwiseAND(F.lit(_CHECK_MASK)) == _check(c)) & (
            c.bitwiseAND(F.get(_places(attempt), i)["mask"]) == F.get(_places(attempt), i)["value"])))
        return F.when(state["open"], _once(single, lambda found: F.struct(
            F.zip_with(state["cells"], _places(attempt), lambda c, place: _combined(c, place, found)).alias("cells"),
            (state["n"] + F.size(found)).alias("n"), (F.size(found) > 0).alias("open")))).otherwise(state)

    start = F.struct(difference.alias("cells"), F.lit(0).alias("n"), F.lit(True).alias("open"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, peel,
                       lambda end: F.when(~F.exists(end["cells"], lambda c: c != 0), end["n"]))


def _recovered_by_set(digests_a: Column, digests_b: Column) -> Column:
    """The same for a set of sketches with room for all digests of both texts.

    Each sketch takes the digests of one remainder. As common ones cancel out,
    the sketch of both texts' digests is the difference of their sketches. Where
    two digests share all their cells, other bits of them are tried, twice.
    """
    sketches = F.floor((F.size(digests_a) + F.size(digests_b)) / _SHARE).cast("int") + 1
    hashed = F.transform(F.concat(digests_a, digests_b), lambda d: F.struct(
        F.pmod(F.xxhash64(d), sketches).alias("at"), d.alias("digest")))
    count = lambda own: F.coalesce(*(_recovered(sketch(own, attempt), attempt) for attempt in range(3)))
    counted = _once(hashed, lambda both: F.aggregate(F.sequence(F.lit(0), sketches - 1), F.lit(0), lambda n, i: F.when(
        n.isNotNull(), n + _once(F.filter(both, lambda h: h["at"] == i)["digest"], count))))
    return F.when(sketches <= _MOST_SKETCHES, counted)


def differing_paragraphs(cells_a: Column, cells_b: Column, digests_a: Column, digests_b: Column) -> Column:
    """How many paragraphs stand in only one of two texts, given their sketches and digests.

    The sketches are subtracted first. If too many paragraphs differ for them, a
    set of sketches with room for all is tried. The digests themselves are
    compared if even this fails, or if the set would be very large.
    """
    first = _recovered(F.zip_with(cells_a, cells_b, lambda a, b: a.bitwiseXOR(b)))
    exact = F.size(F.array_except(digests_a, digests_b)) + F.size(F.array_except(digests_b, digests_a))
    return F.coalesce(first, _recovered_by_set(digests_a, digests_b), exact)


def likeness(differing: Column, digests_a: Column, digests_b: Column) -> Column:
    """The share of two texts' paragraphs that both have, from 0 to 1; 1 if neither has any."""
    total = F.size(digests_a) + F.size(digests_b)
    return F.when(total == 0, F.lit(1.0)).otherwise((total - differing) / (total + differing))
