import math
import random
import re
from collections import Counter

import numpy as np

from eventide.llm import search
from eventide.llm.search import best_scores, search_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def brute(docs, items, k):
    """Score every document for every item."""
    own = [(d, Counter(split(t))) for d, t in docs if split(t)]
    n, total = len(own), sum(c.total() for _, c in own)
    df = Counter(w for _, c in own for w in c)
    out = []
    for item, text in items:
        scored = []
        for d, counts in own:
            m, score = 25 + 75 * counts.total() * n // total, 0
            for w in split(text):
                if tf := counts[w]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scored.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_same_as_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 70)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 9)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Tea", "tea", "x-y", "中文"]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]
    say = lambda n: " ".join(rng.choices(vocabulary, odds, k=n))
    docs = [(i, say(rng.choice([1, 5, 30, 300]))) for i in range(200)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "tea " * 5000)]
    items = [(i, say(rng.choice([1, 3, 12, 40]))) for i in range(30)] + [(50, None), (51, "unheard of"), (52, docs[7][1])]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                             spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute(docs, items, 5)


def test_repeated_ids_clashing_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "red tea", 5), (1, "red tea", 5), (None, "tea", 6), (2, "milk", 7)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(3, "red", "a"), (3, "milk", "b"), (None, "milk", "c")], "item_id long, text string, term string")
    rows = sorted(((r.item_id or 0), r["rank"], r.doc_id) for r in search_documents(docs, items).collect())
    assert rows == [(0, 1, 2), (3, 1, 1), (3, 1, 2), (3, 2, 1)]
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_accumulators_lose_no_best_document():
    rng = np.random.default_rng(5)
    for _ in range(300):
        size, scores, postings = 40, np.zeros(40, "i8"), []
        for _ in range(rng.integers(1, 8)):
            at = np.flatnonzero(rng.random(size) < rng.random())
            postings.append((at, rng.integers(0, rng.integers(2, 50), len(at))))
        for at, added in sorted(postings, key=lambda p: len(p[0])):
            scores[at] += added
        at, found = best_scores(sorted(postings, key=lambda p: len(p[0])), size, 4)
        assert (scores[at] == found).all()
        assert sorted(found.tolist(), reverse=True)[:4] == sorted(scores[scores > 0].tolist(), reverse=True)[:4]
        least = min(sorted(found.tolist(), reverse=True)[:4], default=0)
        assert set(np.flatnonzero((scores >= least) & (scores > 0)).tolist()) == set(at.tolist())
