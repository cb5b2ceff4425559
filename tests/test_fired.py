"""Arrival-fired windows against a sequential model of the held-window map."""

import random

import pytest

from compare import data_dir
from eventide.plans import keyed
from eventide.streaming.runner import await_done


def model(rows):
    """rows: (seq, value, ts_ms) in any order; returns the emitted (parity, start, sum, seq)."""
    held = {}
    out = []
    for seq, value, ts in sorted(rows):
        if value is None:
            continue
        parity = int(abs(value) % 2) * (1 if value >= 0 else -1)
        start = ts - ts % 1000
        windows = held.setdefault(parity, {})
        windows[start] = windows.get(start, 0) + value
        for w in sorted(k for k in windows if k < start):
            out.append((parity, w, windows.pop(w), seq))
    return sorted(out)


@pytest.mark.parametrize("rows_per_range,sizes", [
    (3, {}), (50, {}), (1 << 20, {}), (1 << 20, {"block": 4, "fan": 8}), (1 << 20, {"block": 1, "fan": 64})])
def test_matches_model_on_tables(spark, rows_per_range, sizes):
    base = data_dir("odd")
    got = keyed.arrival_fired_window(spark, base, rows_per_range=rows_per_range, **sizes)
    rows = spark.read.parquet(base + "/keyed_values.parquet").select("seq", "value", "ts_ms").collect()
    expected = model([tuple(r) for r in rows])
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert len(expected) > 0


def test_fixture_reopens_late_window(spark, tmp_path):
    # Values 1 at 100 ms, 3 at 1100, 5 at 900 (late), 7 at 2100, in that arrival order.
    rows = [(1, 0, 1, 100, None), (2, 0, 3, 1100, None), (3, 0, 5, 900, None), (4, 0, 7, 2100, None)]
    df = spark.createDataFrame(rows, "seq long, key long, value int, ts_ms long, arrival_ts timestamp")
    df.write.parquet(str(tmp_path / "keyed_values.parquet"))
    got = sorted(tuple(r) for r in keyed.arrival_fired_window(spark, str(tmp_path)).collect())
    assert got == [(1, 0, 1, 2), (1, 0, 5, 4), (1, 1000, 3, 4)]


def test_random_late_rows(spark, tmp_path):
    rnd = random.Random(3)
    rows, t = [], 0
    for seq in range(400):
        t += rnd.randint(0, 700)
        late = rnd.random() < 0.2
        rows.append((seq, 0, rnd.choice([None, -7, -2, 1, 4, 9, 2 ** 31 - 1]),
                     t - rnd.randint(0, 5000) if late else t, None))
    df = spark.createDataFrame(rows, "seq long, key long, value int, ts_ms long, arrival_ts timestamp")
    df.write.parquet(str(tmp_path / "keyed_values.parquet"))
    expected = model([(r[0], r[2], r[3]) for r in rows])
    for sizes in ({"rows_per_range": 17}, {"block": 3, "fan": 4}):
        got = keyed.arrival_fired_window(spark, str(tmp_path), **sizes)
        assert sorted(tuple(r) for r in got.collect()) == expected

    # The same rows as a stream of five files, one a batch.
    for i in range(5):
        df.filter(f"seq div 80 = {i}").coalesce(1).write.parquet(str(tmp_path / "files" / f"part{i}"))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "files" / "*"))
    await_done(keyed.start_arrival_fired(stream, str(tmp_path / "fired"), str(tmp_path / "checkpoint")))
    streamed = spark.read.parquet(str(tmp_path / "fired")).drop("_batch")
    assert sorted(tuple(r) for r in streamed.collect()) == expected


def test_windows_that_only_get_older_stay_held(spark, tmp_path):
    rows = [(i, 0, 1, (1000 - i) * 1000, None) for i in range(300)]
    schema = "seq long, key long, value int, ts_ms long, arrival_ts timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "old" / "keyed_values.parquet"))
    assert keyed.arrival_fired_window(spark, str(tmp_path / "old"), block=4, fan=4).count() == 0
    rows.append((300, 0, 1, 5_000_000, None))  # fires them all
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "new" / "keyed_values.parquet"))
    got = keyed.arrival_fired_window(spark, str(tmp_path / "new"), block=4, fan=4)
    assert sorted(tuple(r) for r in got.collect()) == model([(r[0], r[2], r[3]) for r in rows])
