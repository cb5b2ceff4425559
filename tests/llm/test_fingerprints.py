import random

from pyspark.sql import functions as F

from eventide.llm.fingerprints import differing_paragraphs, fingerprint, likeness, paragraph_digests, sketch


def test_recovers_what_differs(spark):
    rng = random.Random(11)
    rows = []
    for i, n in enumerate([0, 0, 1, 2, 5, 20, 20, 60, 200, 700] * 6):
        text = [f"line {rng.random()}x{k}" for k in range(n)]
        other = [f"new {rng.random()}" if rng.random() < rng.choice([0, 0.1, 1]) else line for line in text]
        rows.append((i, "\n".join(text), "\n".join(other + ["more"] * (i % 2))))
    df = spark.createDataFrame([*rows, (900, None, ""), (901, "a. b", None)], "i int, a string, b string")
    df = df.select("i", "a", "b", *(paragraph_digests(F.col(c)).alias(f"{c}_own") for c in "ab"))
    df = df.select("*", *(sketch(F.col(f"{c}_own")).alias(f"{c}_cells") for c in "ab"))
    df = df.select("*", differing_paragraphs(*map(F.col, ("a_cells", "b_cells", "a_own", "b_own"))).alias("n"))
    for r in df.select("*", likeness(F.col("n"), F.col("a_own"), F.col("b_own")).alias("like"),
                       *(fingerprint(F.col(f"{c}_cells")).alias(f"{c}_print") for c in "ab")).collect():
        a, b = set(r.a_own), set(r.b_own)
        assert r.n == len(a ^ b)
        assert abs(r.like - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert (r.a_print == r.b_print) == (a == b)
