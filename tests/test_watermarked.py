"""Results that streams give out while they run, over inputs cut into several micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck_rows, normalised
from eventide.functions.parse import parse_volume_lines
from eventide.plans import keyed, volumes
from eventide.streaming.runner import await_done
from eventide.streaming.watermarked import read_windows


def arriving(spark, table, folder, cuts):
    """A stream of a table's rows in order, as files that come one by one; and a function that lets the next ones arrive."""
    rows = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    edges = [0, *rows.select(F.percentile("seq", cuts)).first()[0], 1 << 60]
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")

    def arrive(*parts):
        for i in parts:
            rows.filter((F.col("seq") >= edges[i]) & (F.col("seq") < edges[i + 1])).coalesce(1).write.parquet(f"{folder}/c{i}")

    return stream, arrive


def test_windows_come_out_once_when_they_close(spark, tmp_path):
    stream, arrive = arriving(spark, "keyed_values", tmp_path / "in", [0.3, 0.4, 0.8])
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    run = lambda: await_done(keyed.start_parity_windows(stream, out, checkpoint))
    arrive(0, 1)
    run()
    early = read_windows(spark, out).collect()
    highest = spark.read.parquet(f"{tmp_path}/in/c0", f"{tmp_path}/in/c1").agg(F.max("ts_ms")).first()[0]
    assert early and max(r.window_end for r in early) <= highest - 500
    arrive(2, 3)
    run()  # goes on where it stopped
    run()  # nothing new
    late = read_windows(spark, out).collect()
    assert set(early) < set(late) and len(set(late)) == len(late)
    _, expected = duck_rows(data_dir("odd"), keyed.EVENT_TIME_PARITY_SUM_SQL)
    assert normalised(read_windows(spark, out, ended=True).collect()) == normalised(expected)


@pytest.mark.parametrize("cuts", [[], [0.5], [0.02, 0.03, 0.6]])
def test_spikes_are_the_same_however_batches_are_cut(spark, tmp_path, cuts):
    stream, arrive = arriving(spark, "volume_lines", tmp_path / "in", cuts or [0.0])
    arrive(*range(len(cuts or [0]) + 1))
    spikes = volumes.released_spikes(stream.select("seq", "line"), str(tmp_path / "out"))
    assert assert_same(spikes, data_dir("odd"), volumes.VOLUME_SPIKE_WITHIN_SQL) > 0
    # Those written while it ran are the ones that the watermark has passed.
    events, _ = parse_volume_lines(spark.read.parquet(os.path.join(data_dir("odd"), "volume_lines.parquet")))
    mark = events.agg(F.max("event_ms")).first()[0] - 5000
    written = spark.read.parquet(str(tmp_path / "out" / "spikes")).select("first", "second")
    assert written.filter(F.col("second.event_ms") > mark).count() == 0
    times = events.select(F.col("seq").alias("second_seq"), "event_ms").distinct()
    assert volumes.spike_columns(written, 10_000).count() == spikes.join(times, "second_seq").filter(F.col("event_ms") <= mark).count()
