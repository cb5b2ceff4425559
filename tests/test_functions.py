"""Column functions on small rows built here, including odd ones."""

from pyspark.sql import functions as F

from eventide.functions.parse import event_time_ms, strict_int
from eventide.functions.text import NON_WORD_RUN, code_points, split_tokens
from eventide.operators.running import signed_parity


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_space_tokens_follow_java_split(spark):
    got = _one(spark, split_tokens(F.col("v")), [" a  b ", "", "  ", "a\tb c", "x ", None])
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], ["x"], None]


def test_non_word_tokens(spark):
    got = _one(spark, split_tokens(F.col("v"), NON_WORD_RUN),
               ["hello, world!", "...", ",a", "café au-lait", "日本 go_1"])
    assert got == [["hello", "world"], [], ["", "a"], ["caf", "au", "lait"], ["", "go_1"]]


def test_long_runs_of_separators_are_quick(spark):
    import time
    line = "," * 100_000 + "a"
    start = time.perf_counter()
    assert _one(spark, split_tokens(F.col("v"), NON_WORD_RUN), [line, line + "日" * 100_000]) == [["", "a"]] * 2
    assert time.perf_counter() - start < 5  # takes hours if each separator is tried anew


def test_integers_end_with_the_text(spark):
    assert _one(spark, strict_int(F.col("v")), ["12", "12\r", "12\n", "-3", "--3"]) == [12, None, None, -3, None]


def test_code_points(spark):
    # A made-up name with an emoji outside the basic plane and a trailing space.
    got = _one(spark, code_points(F.col("v")), ["ab ", "", None, "x😀y"])
    assert got == [["a", "b", " "], [], [], ["x", "😀", "y"]]


def test_strict_int(spark):
    got = _one(spark, strict_int(F.col("v")), ["12", "-5", " 4", "1.5", "abc", "2147483648", "", None])
    assert got == [12, -5, None, None, None, None, None, None]


def test_event_time_ms(spark):
    got = _one(spark, event_time_ms(F.col("v")),
               ["2019-10-18 01:00:30", "2019-13-01 00:00:00", "2019-10-18T01:00:30", "2019-10-18 1:00:30", None])
    assert got == [1571360430000, 0, 0, 0, 0]


def test_signed_parity(spark):
    got = _one(spark, signed_parity(F.col("v")), [3, -3, 4, -4, 0, None], "v int")
    assert got == [1, -1, 0, 0, 0, None]


def test_time_text_ignores_session_zone(spark):
    from eventide.sources.files import hour_bucket
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one(spark, event_time_ms(F.col("v")), ["2019-10-18 01:00:30"])
        bucket = spark.createDataFrame([(1571360430000,)], "ms long").select(
            hour_bucket(F.timestamp_millis("ms"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1571360430000]
    assert bucket == "2019-10-18--01"


def test_epoch_ms_text(spark):
    from eventide.functions.parse import epoch_ms_text
    assert _one(spark, epoch_ms_text(F.col("v")), ["1571360430000", "x", "", None, "-5"]) == \
        [1571360430000, 0, 0, 0, -5]
