import random
import re

from pyspark.sql import functions as F

from eventide.llm.contamination import benchmark_hits, hit_words, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    found, hit, names = split(text), set(), set()
    for name, item in items:
        words = split(item)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            for j in range(len(found) - size + 1):
                if found[j:j + size] == words[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return len(found), len(hit), sorted(str(n) for n in names if n is not None)


def test_same_as_comparing_everywhere(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices(["a", "B", "c", "é,", "x-y", "7"], k=n))
    items = [(i, say(rng.choice([0, 1, 3, 4, 5, 9, 20]))) for i in range(40)] + [(7, say(6)), (None, say(5)), (99, None)]
    docs = [(i, say(rng.choice([0, 2, 4, 30, 200]))) for i in range(60)] + [(60, None), (61, "a"), (61, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame(docs, "doc_id long, text string")
    expected = sorted((d, *brute(t, items, 5)) for d, t in docs)
    for pass_bytes in (1_000_000, 150):
        hits = benchmark_hits("text", benchmark, window=5, pass_bytes=pass_bytes)
        rows = df.select("doc_id", hits.alias("h")).select("doc_id", "h.n_words", hit_words(F.col("h")), "h.items").collect()
        assert sorted(map(tuple, rows)) == expected


def test_clean_documents_stay(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"see {passage} there", 5), (2, "plain", 6), (3, None, 7), (4, passage + " other" * 500, 8)],
                                 "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert without_contaminated(docs, benchmark.limit(0)).count() == 4


def test_very_long_text_and_shared_passage(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    text = "far " * 400_000 + passage + " off" * 400_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage), (2, "x " + passage), (3, "far off")], "item_id long, text string")
    hits = docs.select(benchmark_hits("text", benchmark).alias("h")).first().h
    assert hits.n_words == 800_013 and hits["items"] == ["1", "2"]
    assert [(s.first, s.last) for s in hits.spans] == [(400_000, 400_012)]
