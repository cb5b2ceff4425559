"""Jobs over a topic whose partitions are read unevenly."""

import datetime
import json
import random

from eventide.plans import volumes, words
from eventide.streaming.runner import write_batch

SCHEMA = "value string, partition int, offset long, timestamp timestamp"


def lagging_topic(spark, folder, values):
    """A topic of two partitions, of which each is far ahead of the other at times; the values come in time order."""
    start, rng, offsets = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc), random.Random(6), [0, 0]
    parts = [[], []]
    for i, value in enumerate(values):
        p = rng.randrange(2)
        parts[p].append((value, p, offsets[p], start + datetime.timedelta(seconds=i)))
        offsets[p] += 1
    a, b = parts
    files = [a[:10], a[10:30], b[:5], b[5:45], a[30:], b[45:]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i}")
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*"), [
        (r[1], r[2]) for r in sorted(a + b, key=lambda r: r[3])]


def test_word_counts_follow_the_whole_topic(spark, tmp_path):
    rng = random.Random(2)
    lines = [" ".join(rng.choices(["tea", "milk", "a", "b"], k=rng.randrange(1, 4))) for _ in range(120)]
    records, places = lagging_topic(spark, str(tmp_path / "in"), lines)
    out = str(tmp_path / "out")
    words.start_word_count_relay(records, lambda batch, i: write_batch(batch, i, out), str(tmp_path / "check"),
                                 console_rows=0, partitions=2)
    found = {(r.partition, r.line_id, r.pos): json.loads(r.value) for r in spark.read.parquet(out).collect()}
    seen, expected = {}, {}
    for place, line in zip(places, lines):
        for pos, word in enumerate(line.split(" ")):
            seen[word] = seen.get(word, 0) + 1
            expected[(*place, pos)] = {"count": seen[word], "word": word}
    assert found == expected


def test_spikes_follow_the_whole_topic(spark, tmp_path):
    rng = random.Random(3)
    sizes = [rng.choice([1, 500]) for _ in range(120)]
    records, _ = lagging_topic(spark, str(tmp_path / "in"), [f"{i},valid,{n},x" for i, n in enumerate(sizes)])
    volumes.start_topic_spikes(records, str(tmp_path / "out"), str(tmp_path / "check"), partitions=2)
    found = spark.read.parquet(str(tmp_path / "out")).select("first_id", "second_id").collect()
    assert sorted((int(a), int(b)) for a, b in found) == [
        (i, i + 1) for i in range(119) if sizes[i] == 1 and sizes[i + 1] == 500]
