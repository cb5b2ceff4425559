import math

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import negatives
from eventide.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute(rows, is_anchor):
    """Score every row with every anchor."""
    used = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, v) in enumerate(used):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for m, (i, other, w) in enumerate(used) if m != n)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fit[:3], 1)]
    return sorted(out)


def test_same_as_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(negatives, "TOGETHER", 7)
    monkeypatch.setattr(negatives, "RUN_ROWS", 5)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = []
    for i in range(400):
        label = int(rng.integers(4))
        v = centres[label] * rng.random() * 2 + rng.normal(size=6) * rng.choice([.1, .6])
        rows.append((i, v.astype("f4").tolist(), label, 1))
    rows += [(400 + i, rows[8][1], i % 3, 1) for i in range(60)]  # ties
    rows += [(500, None, 1, 1), (510, [0.] * 6, 1, 1), (520, [float("nan")] + [1.] * 5, 1, 1), (530, [None] + [1.] * 5, 1, 1),
             (540, [float("inf")] * 6, 2, 1), (550, [1.] * 6, None, 1), (560, [9.] * 6, 77, 1), (570, [1., 2.], 2, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert len(found) > 300
    assert found == brute(rows, lambda i: i % 10 == 0)


def test_bounds_hold_every_score():
    import pyarrow as pa
    rng = np.random.default_rng(4)
    v = rng.integers(-300, 300, (500, 5))
    v[:20] *= 50
    v[20:30] = 0
    norm, directions = np.linalg.norm(v, axis=1), v[40:44] / np.linalg.norm(v[40:44], axis=1)[:, None]
    angles = np.arccos(np.clip(v @ directions.T / np.maximum(norm, 1)[:, None], -1, 1))
    ids = np.arange(500)
    rows = negatives.Runs(pa.table({"angles": angles.tolist(), "label": ids % 2, "norm": norm, "v": v.tolist(), "row": ids, "id": ids}), 5)
    least, most = rows.bounds(angles, norm)
    for run, (a, b) in enumerate(zip(rows.starts, rows.ends)):
        scores = v @ rows.vectors[a:b].T
        assert (least[:, run] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, run]).all()


def test_repeated_ids_large_numbers_and_no_rows(spark):
    rows = [(1, [1e6, 3e6], 0, 1), (1, [1e6, 3e6], 0, 1), (2, [1e6, 2e6], 1, 1), (3, [1e6, 2e6], 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 1).collect()))
    high, low = 256 ** 2 * 10 ** 13, 256 ** 2 * 7 * 10 ** 12
    assert found == [(1, 1, rank, i, high, low) for rank, i in ((1, 2), (1, 2), (2, 3), (2, 3))]
    assert hard_negatives(df.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
