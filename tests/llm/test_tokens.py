import os
import random

from tokenizers import Tokenizer

from eventide.llm.tokens import PairMerges, token_count

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = ["", " ", "a", "don't we'll  go\n\n now", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "x" * 3000, "ab " * 500,
       "naïve café 12345 ½ ², 北京 ひらがな \U0001f600\U0001f600", "\x1c\x1d a\x85b\xa0c", "ՠ֋֌ ࢏ 1₏ a꟎", "\t\t  \r\n x  ", "مرحبا بالعالم"]


def test_counts_equal_the_tokenizer(spark):
    rng = random.Random(1)
    alphabet = "abcdeth  in'.,!\n0123éßñ中<|>"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    library = Tokenizer.from_file(FILE)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = dict(df.select("i", token_count("text", FILE)).collect())
    assert [found[i] for i in range(len(texts))] == expected


def test_null_and_no_rows(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(token_count("text", FILE)).first()[0] == 0
    assert df.limit(0).select(token_count("text", FILE)).count() == 0


def test_merges_follow_rank_then_position():
    merges = PairMerges(open(FILE, "rb").read())
    merges.ranks = {("a", "b"): 1, ("b", "a"): 0, ("a", "ba"): 2}
    assert merges.merged(list("aba")) == 1
    assert merges.merged(list("abab")) == 2
    assert merges.merged(["c"]) == 1
