import random

from pyspark.sql import functions as F

from compare import data_dir
from eventide.llm.toxicity import Lexicon, density, document_toxicity, fold, learn_lexicon, toxicity, without_toxic

# Made-up words that stand for slurs.
BAD = ["blorgus", "snarfling", "quibbed"]


def corpus(spark, n=600):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = rng.choices([f"w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}" for k in range(100)], k=rng.choice([3, 30, 300]))
        if toxic := i % 4 == 0:
            words[::10] = [rng.choice(BAD) + rng.choice(["", "s", "ing"]) for _ in words[::10]]
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learned_words_in_disguise(spark):
    docs, labels = corpus(spark)
    lexicon = learn_lexicon(docs, labels)
    rows = [(1, "you BLORGUS"), (2, "you bl0rgus"), (3, "you ѕnarfl1ng"), (4, "you quibbed, fool"), (5, "you are kind"),
            (6, None), (7, ""), (8, "kind words " * 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = dict(df.select("doc_id", toxicity("text", lexicon)).collect())
    assert all(scores[i] >= 0.5 for i in (1, 2, 3, 4)) and all(0 <= scores[i] < 0.5 for i in (5, 6, 7, 8))
    assert sorted(r.doc_id for r in without_toxic(df, lexicon).collect()) == [5, 6, 7, 8]


def test_without_examples_nothing_is_toxic(spark):
    docs, labels = corpus(spark, 40)
    for given in (labels.limit(0), labels.withColumn("toxic", F.lit(0))):
        assert learn_lexicon(docs, given).weights == ()
    assert docs.select(toxicity("text", Lexicon(()))).distinct().count() == 1


def test_exception_phrases_take_back_their_words():
    lexicon = Lexicon(((" tras", 2.0), (" trash ", 5.0)), exceptions=("trash can",))
    assert density("a trash can", lexicon) == 0
    assert density("trash can, trash", lexicon) > 0
    assert fold("Trаѕh-c4n!") == " trash can "


def test_held_out_documents(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, base).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n.get((1, 1), 0) / (n.get((1, 1), 0) + n.get((1, 0), 0)) > 0.85  # about eight toxic texts here use words that no labelled one shares
    assert n.get((0, 0), 0) / (n.get((0, 0), 0) + n.get((0, 1), 0)) > 0.98
