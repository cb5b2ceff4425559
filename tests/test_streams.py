"""Stream jobs equal their batch statement, and survive stop and restart."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.plans import items, keyed, words
from eventide.streaming import batched
from eventide.streaming.runner import await_done, read_latest
from compare import assert_same, data_dir

CASES = [
    (words.checkpointed_word_count, words.CHECKPOINTED_WORD_COUNT_SQL),
    (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (words.bucketed_line_archive, words.BUCKETED_LINE_ARCHIVE_SQL),
    (items.item_parity_join, items.ITEM_PARITY_JOIN_SQL),
    (keyed.count_window_average_ttl, keyed.COUNT_WINDOW_AVERAGE_TTL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


def _chunks(spark, table, folder, n):
    """Copy a table into ``n`` files of consecutive rows, for replay in several batches."""
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    order = df.columns[0]
    ranked = df.withColumn("__chunk", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        ranked.filter(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return df


def _stream_dir(spark, folder, schema, max_files):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files)).parquet(f"{folder}/*")


def test_word_count_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="wc-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "text_lines", src, 6)
    # First run stops after two batches; the second resumes from the checkpoint.
    lines = _stream_dir(spark, src, df.schema, 1).select("line_id", "value")
    q = words.start_word_count(lines, f"{base}/counts", f"{base}/ck", console_rows=0,
                               trigger={"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    lines = _stream_dir(spark, src, df.schema, 2).select("line_id", "value")
    await_done(words.start_word_count(lines, f"{base}/counts", f"{base}/ck", console_rows=0))
    got = read_latest(spark, f"{base}/counts", ["word"])
    assert assert_same(got.select("word", F.col("count").cast("long")), data_dir("odd"),
                       words.CHECKPOINTED_WORD_COUNT_SQL) > 0


def test_key_running_sum_any_batch_cuts(spark):
    base = tempfile.mkdtemp(prefix="krs-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "keyed_values", src, 5)
    values = _stream_dir(spark, src, df.schema, 1)
    q = keyed.live_key_running_sum(values).writeStream.format("parquet") \
        .option("checkpointLocation", f"{base}/ck").trigger(availableNow=True).start(f"{base}/out")
    await_done(q)
    got = spark.read.parquet(f"{base}/out").select("key", "seq", "running_sum")
    assert assert_same(got, data_dir("odd"), keyed.KEY_RUNNING_SUM_SQL) > 0


def test_running_word_count_stream_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="rwc-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "text_lines", src, 4)
    lines = _stream_dir(spark, src, df.schema, 1).select("line_id", "value")
    out = words.stream_running_word_counts(words.tokens(lines))
    q = out.writeStream.format("parquet").option("checkpointLocation", f"{base}/ck") \
        .trigger(availableNow=True).start(f"{base}/out")
    await_done(q)
    got = spark.read.parquet(f"{base}/out").select("line_id", F.col("pos").cast("int"), "word", "count")
    assert assert_same(got, data_dir("odd"), words.RUNNING_WORD_COUNT_SQL) > 0


@pytest.mark.parametrize("mixed", [False, True])
def test_pair_mean_ttl_across_batches(spark, tmp_path, mixed):
    df = _chunks(spark, "keyed_values", str(tmp_path / "in"), 1 if mixed else 5)
    if mixed:  # every file holds values of all times
        df.repartition(4, "value").write.mode("overwrite").parquet(str(tmp_path / "in" / "part001"))
    values = _stream_dir(spark, str(tmp_path / "in"), df.schema, 1).select("key", "seq", "value", "arrival_ts")
    assert assert_same(keyed.expiring_pair_means(values), data_dir("odd"), keyed.COUNT_WINDOW_AVERAGE_TTL_SQL) > 0


def test_pair_mean_ttl_example(spark, tmp_path):
    # Values 3 at 0 s, 5 at 11 s and 7 at 12 s for one key; the first expires.
    schema = "key long, seq long, value int, arrival_ts timestamp"
    rows = spark.createDataFrame([(1, 1, 3, 0), (1, 2, 5, 11), (1, 3, 7, 12)], "key long, seq long, value int, at long")
    rows.withColumn("arrival_ts", F.timestamp_seconds("at")).drop("at").write.parquet(str(tmp_path / "in"))
    found = keyed.expiring_pair_means(spark.readStream.schema(schema).parquet(str(tmp_path / "in")))
    assert [tuple(r) for r in found.collect()] == [(1, 3, 6)]


def test_word_count_with_rocksdb_state(spark):
    from eventide.streaming.runner import rocksdb_state_conf
    base = tempfile.mkdtemp(prefix="wc-rocks-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "text_lines", src, 3)
    before = {k: spark.conf.get(k, None) for k in rocksdb_state_conf()}
    try:
        for k, v in rocksdb_state_conf().items():
            spark.conf.set(k, v)
        lines = _stream_dir(spark, src, df.schema, 1).select("line_id", "value")
        await_done(words.start_word_count(lines, f"{base}/counts", f"{base}/ck", console_rows=0))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    got = read_latest(spark, f"{base}/counts", ["word"]).select("word", F.col("count").cast("long"))
    assert assert_same(got, data_dir("odd"), words.CHECKPOINTED_WORD_COUNT_SQL) > 0


def test_running_word_count_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="rwc-restart-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "text_lines", src, 6)
    lines = _stream_dir(spark, src, df.schema, 1).select("line_id", "value")
    q = words.start_running_word_count(lines, f"{base}/updates", f"{base}/ck", console_rows=0,
                                       trigger={"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    lines = _stream_dir(spark, src, df.schema, 2).select("line_id", "value")
    await_done(words.start_running_word_count(lines, f"{base}/updates", f"{base}/ck", console_rows=0))
    got = spark.read.parquet(f"{base}/updates").select("line_id", "pos", "word", "count")
    assert assert_same(got, data_dir("odd"), words.RUNNING_WORD_COUNT_SQL) > 0


def test_search_repeats_across_batches(spark):
    from eventide.plans import searches
    base = tempfile.mkdtemp(prefix="search-", dir="/tmp")
    src = f"{base}/src"
    df = _chunks(spark, "searches", src, 7)
    stream = _stream_dir(spark, src, df.schema, 1)
    await_done(searches.start_search_repeats(stream, f"{base}/pairs", f"{base}/ck"))
    got = spark.read.parquet(f"{base}/pairs").select("user_name", "first_seq", "second_seq", "n")
    assert assert_same(got, data_dir("odd"), searches.KEYED_SEARCH_REPEAT_SQL) > 0


def test_keyed_state_writes_touched_keys_and_merges(spark, tmp_path):
    from eventide.streaming.batched import KeyedState, committed_versions
    path = str(tmp_path / "state")
    state, expected = KeyedState(path, "k", "k string, n long", merge_after=3), {}
    for batch_id in range(8):
        touched = [f"k{batch_id % 3}", None, f"k{batch_id}"]
        keys = spark.createDataFrame([(k,) for k in touched], "k string")
        before = {r.k: r.n for r in state.before(keys, batch_id).collect()}
        assert before == {k: expected[k] for k in touched if k in expected}
        new = {k: batch_id for k in touched}
        state.write(spark.createDataFrame(list(new.items()), "k string, n long"), batch_id)
        assert spark.read.parquet(f"{path}/v={batch_id}").count() == len(new)
        expected |= new
        # A batch that is run again still sees what was before it.
        assert {r.k: r.n for r in state.before(keys, batch_id).collect()} == before
    assert committed_versions(spark, path) == [6, 7] and committed_versions(spark, f"{path}/base") == [5]
    # A later run goes on from the same tables, and removes none that it didn't write.
    later = KeyedState(path, "k", "k string, n long", merge_after=1)
    everything = spark.createDataFrame([(k,) for k in expected], "k string")
    assert {r.k: r.n for r in later.before(everything, 8).collect()} == expected
    assert committed_versions(spark, path) == [6, 7]


def test_sliding_counts_keep_lines_of_late_files(spark, tmp_path):
    df = spark.read.parquet(os.path.join(data_dir("odd"), "text_lines.parquet"))
    for i in (2, 0, 1):  # each file holds times from the whole span
        df.filter(F.pmod("line_id", F.lit(3)) == i).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    got = words.sliding_totals(_stream_dir(spark, str(tmp_path), df.schema, 1))
    assert assert_same(got, data_dir("odd"), words.SLIDING_WORD_COUNT_SQL) > 0


@pytest.mark.parametrize("rows_per_part", [2, 100_000])
def test_parity_join_across_batches(spark, tmp_path, rows_per_part):
    df = _chunks(spark, "item_feed", str(tmp_path / "src"), 4)
    stream = _stream_dir(spark, str(tmp_path / "src"), df.schema, 1)
    await_done(items.start_parity_join(stream, str(tmp_path / "pairs"), str(tmp_path / "checkpoint"),
                                       rows_per_part=rows_per_part))
    got = spark.read.parquet(str(tmp_path / "pairs")).drop("_batch")
    assert assert_same(got, data_dir("odd"), items.ITEM_PARITY_JOIN_SQL) > 0


def test_a_task_of_word_counts_does_not_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 50)
    lines = spark.range(2000).select(F.timestamp_seconds("id").alias("arrival_ts"), F.concat(F.lit("word"), "id").alias("value"))
    sizes = [r["count"] for r in words.second_counts(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000
    assert max(sizes) < 200


def test_item_counts_over_ranges_and_batches(spark, tmp_path, monkeypatch):
    """Whole rows are dealt to ranges; items go on from the counts of earlier ranges and batches."""
    monkeypatch.setattr(batched, "ROWS_PER_TASK", 40)
    rows = [(i, [f"w{i * k % 7}" for k in range(i % 6)] if i % 9 else None) for i in range(200)]
    seen = []

    def sink(counted, batch_id):
        seen.extend(map(tuple, counted.collect()))

    step = batched.item_counts_step("word", "n", str(tmp_path / "state"), sink)
    for batch_id, part in enumerate([rows[:150], rows[150:]]):
        step(spark.createDataFrame(part[::-1], "n long, items array<string>"), batch_id)
    totals, expected = Counter(), []
    for n, items in rows:
        for pos, word in enumerate(items or []):
            totals[word] += 1
            expected.append((n, pos, word, totals[word]))
    assert sorted(seen) == expected
