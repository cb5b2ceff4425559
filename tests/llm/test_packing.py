import gc
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm.packing import best_fit, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def checked(rows, texts, window):
    """Every piece must hold the right ids, and every sequence must be filled from 0 without gaps."""
    library = Tokenizer.from_file(FILE)
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own)
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start:r.start + r.length], "<u4").tobytes())
        parts[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, total in [(parts[k], len(v)) for k, v in ids.items()] + [(v, None) for v in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at <= window
    return len(sequences)


def test_pieces_are_whole(spark):
    rng = random.Random(2)
    letters = ["the", "Thing,", "naïve", "ΣΑΣ", "don't", "a\x1cb", "<|endoftext|>", "<|ENDOFTEXT|>", "A<|StartOfText|>B", "x<|y", "北京", "é", "42nd", "!!", "\xa0"]
    texts = {i: " ".join(rng.choices(letters, k=rng.choice([0, 1, 5, 40, 300]))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "word " * 1000}
    df = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, length string")
    checked(pack_documents(df, window=64).collect(), texts, 64)


def test_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = pack_documents(df, window=8).collect()
    assert sorted((r.doc_id is None, r.length) for r in rows) == [(False, 3), (False, 3), (True, 2)]
    assert pack_documents(df.limit(0)).count() == 0


def test_workers_forget_words_after_packing(spark):
    def remembering(batches):
        for _ in batches:
            found = sum(type(x).__name__ == "WordIds" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": pa.array([found], pa.int64())})

    df = spark.createDataFrame([(i, f"some words {i}") for i in range(40)], "doc_id long, text string")
    assert pack_documents(df.repartition(4)).count() == 40
    assert spark.range(0, 40, 1, 4).mapInArrow(remembering, "n long").groupBy().sum("n").first()[0] == 0


@pytest.mark.parametrize("window", [10, 64, 2048])
def test_best_fit_is_tightest(window):
    rng = random.Random(window)
    lengths = np.array([rng.randint(1, window) for _ in range(500)])
    free, expected = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [f for f in free if f >= lengths[i]]
        rest = min(fits) if fits else window
        if fits:
            free.remove(rest)
        free.append(rest - lengths[i])
        expected.append(window - rest)
    at, offset = best_fit(lengths, window)
    assert [offset[i] for i in sorted(range(len(lengths)), key=lambda i: -lengths[i])] == expected
    assert len(set(at)) == len(free)
