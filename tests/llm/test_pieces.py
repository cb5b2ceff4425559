import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from eventide.llm.pieces import PieceModel, decode_pieces, encode_pieces, piece_spans

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", " ", "   ", "a", "  two  spaces ", "▁a ▁", "tab\tline\n\n end ", "<s> </s> <unk> <0x0A>", "x" * 3000, "ab " * 900,
       " " * 100, "ﬁne ① ½ ² Å é 가  　x", "北京 ひらがな \U0001f600\U0001f600", "null\0byte", "﻿mark", "مرحبا بالعالم"]


def texts():
    rng = random.Random(1)
    alphabet = "abcdeth  in'.,!\n0123éßñ中ﬁ①́ ▁"
    return ODD + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]


def model_with(rules, **changes):
    """The model with another normalisation."""
    proto = ModelProto.FromString(open(FILE, "rb").read())
    if rules:
        made = ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto())
        proto.normalizer_spec.precompiled_charsmap = made.normalizer_spec.precompiled_charsmap
    for name, value in changes.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_pieces_and_spans_equal_the_library(rules, trim, prefix):
    data = model_with(rules, remove_extra_whitespaces=trim, add_dummy_prefix=prefix)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=data), PieceModel(data)
    for text in texts():
        pieces = library.encode(text.encode(), return_type="proto").pieces
        ids, cuts = own.encode(text)
        assert ids.tolist() == [p.id for p in pieces], text
        assert list(zip(cuts.tolist(), cuts.tolist()[1:])) == [(p.begin, p.end) for p in pieces], text
        assert own.decode(ids.tolist()) == library.decode(ids.tolist())


def test_columns(spark):
    library, rows = sentencepiece.SentencePieceProcessor(model_file=FILE), [*enumerate(texts()), (-1, None), (1, " ")]
    df = spark.createDataFrame(rows, "ids int, text string").repartition(3)
    df = df.select("ids", "text", encode_pieces("text", FILE, add_end=True).alias("e"))
    df = df.select("ids", "text", "e", piece_spans(F.col("e")).alias("spans"), decode_pieces(F.col("e.ids"), FILE).alias("back"))
    found = df.collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.text or ""
        assert r.e.ids == library.encode(text, add_eos=True)
        assert r.back == library.decode(r.e.ids)
        assert b"".join(text.encode()[s.first:s.after] for s in r.spans) == text.encode()
    assert df.limit(0).count() == 0


def test_decodes_any_ids():
    library, own = sentencepiece.SentencePieceProcessor(model_file=FILE), PieceModel(open(FILE, "rb").read())
    rng = random.Random(2)
    for _ in range(500):
        ids = rng.choices([0, 1, 2, *range(3, 300), *range(300, 32_000, 700)], k=rng.randrange(8))
        assert own.decode(ids) == library.decode(ids), ids
    assert own.decode([]) == ""


def test_long_and_short_words_merge_alike():
    own, rng = PieceModel(open(FILE, "rb").read()), random.Random(3)
    for _ in range(2000):
        word = "▁" * rng.randrange(4) + "".join(rng.choices("theinsor▁", k=rng.randrange(1, 40)))
        assert own._merged_short(word) == own._merged_long(word)
