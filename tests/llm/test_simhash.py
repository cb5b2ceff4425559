import random

import numpy as np
import xxhash

from eventide.llm.simhash import close_pairs, components, fingerprint_links, near_duplicates, without_near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Component of each row by comparing all pairs."""
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    docs = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice([0, 1, 2, 3, 40, 200]))
        for _ in range(rng.randrange(4)):
            docs.append(" ".join(text))
            text = text[:]
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
    docs += [None, "", "\x0b A\tb"]
    df = spark.createDataFrame([(i, d, 0) for i, d in enumerate(docs)], "doc_id long, text string, print int")
    prints = [slow_fingerprint(d) for d in docs]
    rows = sorted(map(tuple, near_duplicates(df).collect()))
    assert rows == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, groups(prints, 2)))]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in rows})
    assert near_duplicates(df.limit(0)).count() == 0


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 30, dtype="u8")
    prints = np.array([b ^ np.uint64(sum(1 << int(i) for i in rng.integers(0, 64, rng.integers(0, 5))))
                       for b in rng.choice(base, 400)])
    keys = np.sort(rng.integers(0, 3, 400)).astype("i8")
    for radius in (1, 2, 3):
        found = {(int(i), int(j)) for left, right in close_pairs(keys, prints, radius) for i, j in zip(left, right)}
        assert found == {(i, j) for i in range(400) for j in range(i + 1, 400)
                         if keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}


def test_links_join_large_buckets(spark, monkeypatch):
    monkeypatch.setattr("eventide.llm.simhash._DIRECT", 20)
    rng = random.Random(6)
    prints = sorted({1 << rng.randrange(32) | 1 << rng.randrange(32) | 1 << rng.randrange(64) for _ in range(150)} | {-5})
    signed = [p - (1 << 64) if p >> 63 == 1 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    roots = dict(map(tuple, components(fingerprint_links(df)).collect()))
    unsigned = [p & (1 << 64) - 1 for p in signed]
    label = groups(unsigned, 2)
    for i, a in enumerate(signed):
        for j in range(i):
            assert (roots.get(a, a) == roots.get(signed[j], signed[j])) == (label[i] == label[j])


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 102), (101, 103), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    assert dict(map(tuple, components(df).collect())) == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 104), 100)}
