"""Letter pattern jobs: against SQL on the tables, and against a brute-force
sequential model on small streams the test builds."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.patterns import greedy_loop_matches, loop_matches
from eventide.plans import letters
from compare import assert_same, data_dir

CASES = [
    (letters.letter_followed_by, letters.LETTER_FOLLOWED_BY_SQL),
    (letters.letter_loop_within, letters.LETTER_LOOP_WITHIN_SQL),
    (letters.letter_loop_match, letters.LETTER_LOOP_MATCH_SQL),
    (letters.letter_loop_consecutive, letters.LETTER_LOOP_CONSECUTIVE_SQL),
    (letters.greedy_no_skip, letters.GREEDY_NO_SKIP_SQL),
    (letters.greedy_skip_to_next, letters.GREEDY_SKIP_TO_NEXT_SQL),
    (letters.greedy_skip_past_last, letters.GREEDY_SKIP_PAST_LAST_SQL),
    (letters.greedy_skip_match, letters.GREEDY_SKIP_MATCH_SQL),
    (letters.greedy_skip_to_last, letters.GREEDY_SKIP_TO_LAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


# ---- sequential models -------------------------------------------------------

def model_loops(seq, mode):
    """All (start_idx, loop idx tuple, end_idx) of c a+ b for one stream."""
    out = []
    for ci, s in enumerate(seq):
        if s != "c":
            continue
        a_idx = [i for i in range(ci + 1, len(seq)) if seq[i] == "a"]
        if not a_idx:
            continue
        if mode == "combinations":
            sets = []
            for last in range(len(a_idx)):
                if last == 0:
                    sets.append((a_idx[0],))
                    continue
                middle = a_idx[1:last]
                for r in range(len(middle) + 1):
                    for sub in itertools.combinations(middle, r):
                        sets.append((a_idx[0], *sub, a_idx[last]))
        else:
            sets = [tuple(a_idx[:k]) for k in range(1, len(a_idx) + 1)]
            if mode == "consecutive":
                sets = [t for t in sets if t[-1] - t[0] == len(t) - 1]
        for t in sets:
            b = next((i for i in range(t[-1] + 1, len(seq)) if seq[i] == "b"), None)
            if b is not None:
                out.append((ci, t, b))
    return sorted(out)


def model_greedy(seq, skip):
    """Greedy b+ then c under a skip strategy, by visiting candidates in order."""
    cands = [(j, i) for j in range(len(seq)) if seq[j] == "c" for i in range(j) if seq[i] == "b"]
    cands.sort()
    cut, out = None, []
    for j, i in cands:
        if cut is not None and i < cut:
            continue
        loop = tuple(k for k in range(i, j) if seq[k] == "b")
        out.append((loop, j))
        new = {"none": None, "to_next": i + 1, "past_last": j + 1, "to_first": i, "to_last": loop[-1]}[skip]
        if new is not None:
            cut = new if cut is None else max(cut, new)
    return sorted(out)


def _frame(spark, streams):
    rows = []
    seq = 0
    for sid, letters_ in enumerate(streams):
        counts = {}
        for s in letters_:
            counts[s] = counts.get(s, 0) + 1
            rows.append((seq, sid, s, counts[s]))
            seq += 1
    return spark.createDataFrame(rows, "seq long, stream_id long, s string, no int")


def _random_streams(n, length, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcd") for _ in range(rnd.randint(0, length))) for _ in range(n)]


# Example streams: a worked loop example with gaps and two ends, the greedy
# example, and generated ones.
FIXED = ["cdaaadabcaab", "bbbc", "", "c", "ab", "bcbcbbc", "aaccabab"]


@pytest.mark.parametrize("mode", ["relaxed", "consecutive", "combinations"])
def test_loops_match_model(spark, mode):
    streams = FIXED + _random_streams(60, 11, seed=7)
    df = _frame(spark, streams)
    got = loop_matches(df, F.col("s") == "c", F.col("s") == "a", F.col("s") == "b",
                       key="stream_id", order="seq", mode=mode)
    rows = got.select("stream_id", "start.seq", F.transform("loop", lambda x: x["seq"]), "end.seq").collect()
    offsets = []
    total = 0
    for s in streams:
        offsets.append(total)
        total += len(s)
    actual = sorted((r[0], r[1] - offsets[r[0]], tuple(x - offsets[r[0]] for x in r[2]), r[3] - offsets[r[0]])
                    for r in rows)
    expected = sorted((sid, c, t, b) for sid, s in enumerate(streams) for c, t, b in model_loops(s, mode))
    assert actual == expected
    if mode == "relaxed":
        assert sum(1 for r in expected if r[0] == 0) == 8
    if mode == "consecutive":
        assert sum(1 for r in expected if r[0] == 0) == 5
    if mode == "combinations":
        assert sum(1 for r in expected if r[0] == 0) == 34


@pytest.mark.parametrize("skip", ["none", "to_next", "past_last", "to_first", "to_last"])
def test_greedy_matches_model(spark, skip):
    streams = FIXED + _random_streams(80, 12, seed=11)
    df = _frame(spark, streams)
    got = greedy_loop_matches(df, F.col("s") == "b", F.col("s") == "c", key="stream_id", order="seq", skip=skip)
    rows = got.select("stream_id", F.transform("loop", lambda x: x["seq"]), "end.seq").collect()
    offsets, total = [], 0
    for s in streams:
        offsets.append(total)
        total += len(s)
    actual = sorted((r[0], tuple(x - offsets[r[0]] for x in r[1]), r[2] - offsets[r[0]]) for r in rows)
    expected = sorted((sid, loop, j) for sid, s in enumerate(streams) for loop, j in model_greedy(s, skip))
    assert actual == expected
    fixture = sorted((loop, j) for sid, loop, j in expected if sid == 1)
    want = {"none": 3, "to_next": 3, "to_first": 3, "past_last": 1, "to_last": 2}[skip]
    assert len(fixture) == want


# Long one-sided layouts: every loop event before every start (no match), and
# the reverse (every start with every later loop event).
LAYOUTS = ["a" * 40 + "c" * 40 + "b", "c" * 25 + "a" * 25 + "b", "b" * 30 + "c" * 30, "c" * 20 + "b" * 20 + "c"]


@pytest.mark.parametrize("mode", ["relaxed", "consecutive"])
def test_loops_on_one_sided_layouts(spark, mode):
    df = _frame(spark, LAYOUTS)
    got = loop_matches(df, F.col("s") == "c", F.col("s") == "a", F.col("s") == "b",
                       key="stream_id", order="seq", mode=mode)
    offsets, total = [], 0
    for s in LAYOUTS:
        offsets.append(total)
        total += len(s)
    rows = got.select("stream_id", "start.seq", F.transform("loop", lambda x: x["seq"]), "end.seq").collect()
    actual = sorted((r[0], r[1] - offsets[r[0]], tuple(x - offsets[r[0]] for x in r[2]), r[3] - offsets[r[0]])
                    for r in rows)
    expected = sorted((sid, c, t, b) for sid, s in enumerate(LAYOUTS) for c, t, b in model_loops(s, mode))
    assert actual == expected


def test_greedy_every_pair_on_one_sided_layouts(spark):
    df = _frame(spark, LAYOUTS)
    got = greedy_loop_matches(df, F.col("s") == "b", F.col("s") == "c", key="stream_id", order="seq", skip="none")
    offsets, total = [], 0
    for s in LAYOUTS:
        offsets.append(total)
        total += len(s)
    rows = got.select("stream_id", F.transform("loop", lambda x: x["seq"]), "end.seq").collect()
    actual = sorted((r[0], tuple(x - offsets[r[0]] for x in r[1]), r[2] - offsets[r[0]]) for r in rows)
    expected = sorted((sid, loop, j) for sid, s in enumerate(LAYOUTS) for loop, j in model_greedy(s, "none"))
    assert actual == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_combinations_match_sql(spark, folder):
    base = data_dir(folder)
    assert assert_same(letters.letter_loop_combinations(spark, base), base,
                       letters.LETTER_LOOP_COMBINATIONS_SQL) > 0
