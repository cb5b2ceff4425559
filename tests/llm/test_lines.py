import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm.lines import (
    _marked,
    _may_be_close,
    one_character_apart,
    variant_hashes,
    within_words,
    without_repeated_lines,
)


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def word_distance(a, b):
    if set(a).isdisjoint(b):
        return max(len(a), len(b))
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    x, y = a.split(), b.split()
    return one_edit_apart(a, b) or word_distance(x, y) <= min(len(x), len(y)) // 20


def brute(docs, least):
    """Compare every line with all earlier ones; docs are sorted by id."""
    earlier, out = [], []
    for key, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            plain = " ".join(line.lower().split())
            if not plain:
                kept.append(line)
                continue
            if plain not in earlier and not any(
                    min(len(plain), len(e)) >= least and near(plain, e) for e in earlier):
                kept.append(line)
            earlier.append(plain)
        out.append((key, None if text is None else "\n".join(kept)))
    return out


def test_same_as_comparing_all_lines(spark):
    rng = random.Random(7)
    lines = ["".join(rng.choices("ab cé", k=rng.choice([3, 19, 20, 21, 33, 34, 50, 130]))) for _ in range(60)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rng.randrange(5)):
            line = rng.choice(lines)
            at = rng.randrange(len(line))
            text.append(rng.choice([line, line.upper(), f"  {line}", line[:at] + line[at + 1:], line[:at] + "x" + line[at:],
                                    line[:at] + "y" + line[at + 1:], line[:at] + "zz" + line[at:]]))
        docs.append((i, "\n".join(text)))
    docs += [(200, None), (201, ""), (202, "\n\n")]
    df = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, repeats int").repartition(5)
    found = without_repeated_lines(df, min_chars=20).select("row.doc_id", "row.text").collect()
    assert sorted(map(tuple, found)) == brute(docs, 20)


def test_short_lines_go_if_equal(spark):
    df = spark.createDataFrame([(1, "Read more\n\nfirst"), (2, "read  more\n\nRead mare\nsecond")], "doc_id long, text string")
    rows = without_repeated_lines(df).select("row.*").collect()
    assert sorted(map(tuple, rows)) == [(1, "Read more\n\nfirst"), (2, "\nRead mare\nsecond")]


def test_repeated_rows_and_columns(spark):
    line = "the same line of more than forty characters in each row"
    df = spark.createDataFrame([(1, line, "a"), (1, line, "b"), (2, f"{line}\nend", "c"), (None, line, "d")],
                               "doc_id long, text string, `x.y` string")
    rows = without_repeated_lines(df).select("row.*").collect()
    # The row without an id is the first one.
    assert sorted((r.doc_id or 0, r.text, r["x.y"]) for r in rows) == [
        (0, line, "d"), (1, "", "a"), (1, "", "b"), (2, "end", "c")]
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_lines_within_the_bound_share_a_variant():
    rng = random.Random(9)
    for changes in (2, 4, 10):
        for _ in range(300):
            line = rng.choices(range(1, rng.choice([3, 90])), k=rng.randrange(4, 60))
            other = list(line)
            for _ in range(changes // 2):  # a replaced token is one change in each line
                other[rng.randrange(len(other))] = rng.randrange(1, 99)
            tokens = np.array(line + other, "u8") * np.uint64(0x9E3779B97F4A7C15)
            hashes, of_line = variant_hashes(tokens, np.repeat([0, 1], len(line)), np.array([changes] * 2), np.zeros(2, "u8"))
            assert set(hashes[of_line == 0].tolist()) & set(hashes[of_line == 1].tolist())


def test_one_character_apart():
    rng = random.Random(8)
    for _ in range(3000):
        a = "".join(rng.choices("ab", k=rng.randrange(1, 9)))
        b = "".join(rng.choices("ab", k=rng.randrange(1, 9)))
        if a != b:
            assert one_character_apart(a, b) == one_edit_apart(a, b)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at:at + rng.randrange(2)] = rng.choices(range(100, 999), k=rng.randrange(2))
    return words


def test_word_distance_within_a_bound():
    rng = random.Random(3)
    for _ in range(2000):
        a = rng.choices(range(4), k=rng.randrange(1, 12))
        b = edited(rng, a, rng.randrange(3)) if rng.random() < .5 else rng.choices(range(4), k=rng.randrange(12))
        most = rng.randrange(5)
        assert within_words(a, b, most) == (word_distance(a, b) <= most)


def test_reworded_lines_same_as_comparing_all(spark):
    rng = random.Random(5)
    passage = rng.choices(range(100, 999), k=30)
    lines = [rng.choices(range(100, 999), k=k) for k in (19, 20, 21, 39, 40, 41, 60, 100, 130)]
    lines += [passage + rng.choices(range(100, 999), k=k) for k in (1, 2, 3, 5, 30)]
    lines += [[rng.randrange(100, 102) for _ in range(45)]]
    texts = [" ".join(map(str, edited(rng, rng.choice(lines), rng.randrange(9)))) for _ in range(250)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = without_repeated_lines(df.repartition(5)).select("row.*").collect()
    gone = {key for key, text in brute(list(enumerate(texts)), 40) if not text}
    assert {r.doc_id for r in rows if not r.text} == gone
    assert 50 < len(gone) < 220


def test_marks_tell_versions_of_a_line_apart(spark):
    rng = random.Random(6)
    base, lines = rng.choices(range(100, 999), k=87), []
    for i in range(150):  # any two differ in about six words, and four are allowed
        words = list(base)
        for k, at in enumerate(rng.sample(range(87), 3)):
            words[at] = 1000 + 3 * i + k
        lines.append(" ".join(map(str, words)))
    close = " ".join(map(str, [*base[:40], 1, 2, *base[42:80], 3, 4, *base[82:]]))
    marks = _marked(pa.array([" ".join(map(str, base)), close, *lines])).to_pylist()
    df = spark.createDataFrame([(i, m) for i, m in enumerate(marks)],
                               "i int, m struct<words:int,of_words:array<bigint>,of_pairs:array<bigint>>")
    pairs = df.alias("a").join(df.alias("b"), F.expr("a.i < b.i")).filter(_may_be_close("a.m", "b.m"))
    met = {tuple(r) for r in pairs.select("a.i", "b.i").collect()}
    assert {(0, i) for i in range(1, 152)} <= met
    assert sum(a > 1 for a, b in met) < 0.05 * 150 * 149 / 2
