"""Scoring texts for toxicity with a weighted lexicon learned from labelled documents."""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventide.llm.shared import saved, text_bytes
from eventide.sources.tables import read_table

# Letters of other alphabets that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһӏкмтвнαορντικ", "aeopcyxijsdhlkmtbhaopvtik", strict=True))
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases that hold a word which is toxic elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "pond scum", "clown fish")

_FOLD = {ord(c): " " for c in map(chr, range(128)) if not c.isalnum()}
_FOLD |= {ord(k): v for k, v in (HOMOGLYPHS | SUBSTITUTES).items()}
_FOLD |= {c: " " for c in (*range(0xA0, 0xC0), *range(0x2000, 0x2070), 0x3000, 0x3001, 0x3002)}

# Labelled documents that a lexicon is learned from at most, and the terms that it keeps.
SAMPLE_DOCUMENTS = 20_000
LEXICON_TERMS = 5_000
# Terms of a lexicon must stand out by far more than chance.
_LEAST_SURPRISE = 8


def fold(text: str) -> str:
    """Lower-case words between single spaces, with look-alike letters and digits as plain letters."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


def terms(folded: str) -> set[str]:
    """What a lexicon can hold of a text: its words, and their first four to six letters as stems."""
    found = set(folded.split())
    return {f" {w} " for w in found} | {f" {w[:n]}" for w in found for n in (4, 5, 6) if len(w) > n}


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases, and the logistic curve from a text's density to its score."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    intercept: float = -3.0


@functools.lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds all terms at once; an exception phrase takes back the weight of the terms inside it."""
    automaton = ahocorasick.Automaton()
    for term, weight in weights:
        automaton.add_word(term, weight)
    automaton.make_automaton()
    undone = {p: -sum(w for _, w in automaton.iter(p)) for p in map(fold, exceptions)}
    for phrase, weight in undone.items():
        automaton.add_word(phrase, automaton.get(phrase, 0.0) + weight)
    automaton.make_automaton()
    return automaton


def density(text: str, lexicon: Lexicon) -> float:
    """Weight of the terms outside exception phrases, over the logarithm of the text's length in words."""
    if not lexicon.weights:
        return 0.0
    folded = fold(text)
    total = sum(weight for _, weight in _automaton(lexicon.weights, lexicon.exceptions).iter(folded))
    return total / math.log(math.e + folded.count(" "))


def copy_marks(text: str) -> tuple[int, int, int]:
    """Three extreme hashes over runs of five words, most of which copies share even if some words differ."""
    found = fold(text).split()
    runs = [" ".join(found[i:i + 5]) for i in range(max(1, len(found) - 4))]
    hashes = np.fromiter((xxh3_64_intdigest(r.encode()) for r in runs), "u8", len(runs))
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return tuple(np.array([hashes.min(), hashes.max(), mixed.min()]).view("i8").tolist())


def _without_copies(texts: DataFrame) -> DataFrame:
    """One of each group of copies, so that chance words of a text that was copied often don't count often."""
    @F.arrow_udf("array<bigint>")
    def marks(column: pa.Array) -> pa.Array:
        return pa.array((copy_marks(t.as_py().decode()) for t in column), pa.list_(pa.int64()))

    marked = texts.withColumn("marks", marks("text"))
    marked = marked.select(*texts.columns, *(F.col("marks")[i].alias(f"mark{i}") for i in range(3)))
    for i in range(3):
        marked = marked.dropDuplicates([f"mark{i}"])
    return marked.select(*texts.columns)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term the toxic and other documents that hold it, summed over one task's share of the sample."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update(terms(fold(text.as_py().decode())))
    harmful = [t for t, n in counts[1].items()]
    yield pa.RecordBatch.from_pydict({"term": pa.array(harmful, pa.string()),
                                      "toxic": pa.array([counts[1][t] for t in harmful], pa.int64()),
                                      "other": pa.array([counts[0][t] for t in harmful], pa.int64())})
    rest = [t for t in counts[0] if t not in counts[1]]
    for i in range(0, len(rest), 100_000):
        part = rest[i:i + 100_000]
        yield pa.RecordBatch.from_pydict({"term": pa.array(part, pa.string()), "toxic": pa.array([0] * len(part), pa.int64()),
                                          "other": pa.array([counts[0][t] for t in part], pa.int64())})


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", sample: int = SAMPLE_DOCUMENTS, size: int = LEXICON_TERMS) -> Lexicon:
    """Learn weights from labelled documents (label 1 toxic, 0 not; others are ignored).

    At most about ``sample`` labels are used, chosen by a hash of their id. Four
    fifths of their texts give the weights: the logarithm of how much more often
    toxic texts hold a term. The others set the curve from density to score.
    Without toxic examples the lexicon is empty and every score is low.
    """
    places = 1_000_000
    labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic"),
        F.pmod(F.xxhash64(id_col), F.lit(places)).alias("place"))
    labels = labels.filter(F.col("place") < places * sample // max(1, labels.count()))
    chosen = docs.select(F.col(id_col).alias("labelled"), text_bytes(text_col).alias("text")).join(
        F.broadcast(labels), "labelled").select("text", "toxic", "place")
    chosen = saved(_without_copies(chosen))
    teach, tune = chosen.filter("place % 5 > 0"), chosen.filter("place % 5 = 0")

    totals = {r.toxic: r["count"] for r in teach.groupBy("toxic").count().collect()}
    if not totals.get(1):
        return Lexicon(())
    counted = teach.select("text", "toxic").mapInArrow(_count_terms, "term string, toxic long, other long")
    odds = F.log((F.col("toxic") + 0.5) / (totals[1] + 1)) - F.log((F.col("other") + 0.5) / (totals.get(0, 0) + 1))
    # How unlikely so many toxic texts would hold the term if it meant nothing (Chernoff's bound, as a logarithm).
    texts, share = F.col("toxic") + F.col("other"), totals[1] / (totals[1] + totals.get(0, 0))
    surprise = F.col("toxic") * F.log(F.col("toxic") / texts / share) + F.when(F.col("other") == 0, 0.0).otherwise(
        F.col("other") * F.log(F.col("other") / texts / max(1 - share, 1e-9)))
    found = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter(
        "toxic > 0").select("term", odds.alias("weight"), surprise.alias("surprise")).filter(
        (F.col("weight") > 2) & (F.col("surprise") > _LEAST_SURPRISE)).orderBy(
        F.desc("surprise"), "term").limit(size).collect()
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r.term), r.term)):
        stems = (row.term[:n] for n in range(4, len(row.term)))
        if not any(weights.get(stem, -math.inf) >= row.weight - 1 for stem in stems):  # a stem says as much
            weights[row.term] = row.weight
    lexicon = Lexicon(tuple(sorted(weights.items())))
    points = tune.select(_density("text", lexicon).alias("x"), "toxic").collect()
    return _fit_curve(lexicon, np.array([p.x for p in points]), np.array([p.toxic for p in points], "float64"))


def _fit_curve(lexicon: Lexicon, x: np.ndarray, y: np.ndarray) -> Lexicon:
    """Logistic regression on one feature by Newton steps, held back a little so that it always has an end."""
    if not 0 < y.sum() < len(y):
        return lexicon
    data, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        hessian = data.T @ (data * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, data.T @ (y - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return Lexicon(lexicon.weights, lexicon.exceptions, float(beta[0]), float(beta[1]))


def _density(data: str | Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def densities(texts: pa.Array) -> pa.Array:
        return pa.array((density(t.as_py().decode(), lexicon) for t in texts), pa.float64())

    return densities(data)


def toxicity(text: str | Column, lexicon: Lexicon) -> Column:
    """A score from 0 to 1, higher for texts that are likelier toxic; null counts as empty."""
    return 1 / (1 + F.exp(-(_density(text_bytes(text), lexicon) * lexicon.slope + lexicon.intercept)))


def without_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.filter(toxicity(text_col, lexicon) < threshold)


def held_out(id_col: str | Column) -> Column:
    """The fifth of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % 5 == 0


def learn_from_tables(spark: SparkSession, tables: str) -> Lexicon:
    """The lexicon of the corpus, from its labelled documents that aren't held out."""
    labels = read_table(spark, tables, "labels").filter(~held_out("doc_id"))
    return learn_lexicon(read_table(spark, tables, "documents"), labels)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its toxicity score and the label that follows from it."""
    lexicon = learn_from_tables(spark, tables)
    scored = read_table(spark, tables, "documents").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
