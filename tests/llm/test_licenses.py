import random

from eventide.llm.licenses import NOTICES, PHRASES, Template, notices, token_frequency
from eventide.llm.shared import words


def brute(text, templates, threshold):
    """Labels, by comparing every block of a text with every template."""
    found, labels = words((text or "").encode()), set()
    for t in templates:
        own = words(t.text.encode())
        for i in range(max(1, len(found) - len(own) + 1)):
            block = found[i:i + len(own)]
            if block == own if t.phrase else len(set(own) & set(block)) >= threshold * len(set(own)) - 1e-9:
                labels.add((t.label, t.phrase))
    return labels


def test_same_as_comparing_all_blocks(spark):
    rng = random.Random(9)
    templates = (Template("x", "a b c", phrase=True), Template("x", "a b a", phrase=True), Template("y", "a b c d e f f g"),
                 Template("z", "h i j k"))
    texts = [" ".join(rng.choices("abcdefghijklmno", k=rng.choice([0, 1, 3, 6, 8, 40]))) for _ in range(300)] + [None, "A-b,C"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = df.select("i", notices("text", token_frequency(df, templates), templates, 0.75).alias("n")).collect()
    for i, n in rows:
        assert {(m.label, m.phrase) for m in n.matches} == brute(texts[i], templates, 0.75), texts[i]
        assert n.n_words == len(words((texts[i] or "").encode()))
        for m in (m for m in n.matches if m.phrase):
            assert words(texts[i].encode())[m.first:m.last + 1] in ([b"a", b"b", b"c"], [b"a", b"b", b"a"])
        places = sum(" ".join(w.decode() for w in words((texts[i] or "").encode())[k:k + 3]) in ("a b c", "a b a") for k in range(40))
        assert sum(m.phrase for m in n.matches) == places


def test_wrapped_and_changed_notices(spark):
    notice = NOTICES[0].text.replace("copy", "duplicate").replace(" ", "\n * ", 20)
    df = spark.createDataFrame([(f"code {notice} more " + "words " * 300,), ("all of the rights are reserved",)], "text string")
    found = [{m.label for m in r[0].matches} for r in df.select(notices("text", {}, PHRASES + NOTICES)).collect()]
    assert found == [{"mit"}, set()]
