import random

from eventide.llm.urls import judge_urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_hosts_paths_and_rules(spark):
    urls = {
        "https://a.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/"), "http://example.net": ("example.net", "", None),
        "http://myexample.com/de/": ("myexample.com", "/de/", None), "http://x.example.com/de/y#z": ("x.example.com", "/de/y", "example.com/de/"),
        "ftp://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/"), "http://d.org?e/fr/": ("d.org", "", None),
        "no scheme.net/": ("", "", None), "": ("", "", None), None: ("", "", None), "http://É.net/\n/a": ("É.net", "/\n/a", "net/"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, ratio string")
    rows = judge_urls(df).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(urls.values())
    assert all(r.verdict == dict((t, v) for v, t in RULES)[r.rule] for r in rows if r.rule)
    assert judge_urls(df.limit(0)).count() == 0


def test_models_tell_kinds_apart(spark):
    rng = random.Random(10)
    make = lambda parts: "-".join(rng.choices(parts, k=3)) + str(rng.randrange(100))
    good, bad = ["garden", "recipe", "history"], ["xxwin", "casino", "pillz"]
    rows = [f"http://{make(good)}.example.net/en/" for _ in range(200)] + [f"http://{make(bad)}.net/en/" for _ in range(200)]
    tests = [(f"http://{make(good)}.example.io/en/", "allow") for _ in range(30)] + [(f"http://{make(bad)}.io/en/", "block") for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(rows + [u for u, _ in tests])), "page_id long, url string")
    found = judge_urls(df).filter("rule is null").orderBy("page_id").collect()
    assert sum(r.verdict == v for r, (_, v) in zip(found, tests, strict=True)) >= 57


def test_model_ratios_match_a_plain_one(spark):
    """Witten-Bell smoothing by hand over all contexts of up to two characters."""
    import math
    from collections import defaultdict

    from eventide.llm.urls import gram_ratios
    texts = [("abab", True), ("abba", True), ("bbcb", False), ("cab", False), ("acca", None)]
    rows = {r.gram: r.ratio for r in gram_ratios(spark.createDataFrame(texts, "symbols string, accepted boolean"), 2).collect()}
    chance = {}
    for kind in (True, False):
        counts = defaultdict(lambda: defaultdict(int))
        for text in (f"^^{t}$" for t, k in texts if k is kind):
            for i in range(2, len(text)):
                for n in range(3):
                    counts[text[i - n:i]][text[i]] += 1

        def p(context, c, counts=counts):
            shorter = p(context[1:], c) if context else 1 / 64
            seen = counts[context]
            return (seen[c] + sum(v > 0 for v in seen.values()) * shorter) / (sum(seen.values()) + sum(v > 0 for v in seen.values())) \
                if sum(seen.values()) else shorter
        chance[kind] = {g: p(g[:2], g[2]) for g in rows}
    assert all(math.isclose(rows[g], math.log(chance[True][g] / chance[False][g]), abs_tol=1e-9) for g in rows)
