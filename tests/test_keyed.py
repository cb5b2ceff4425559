import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from eventide.operators.windows import merged_sessions
from eventide.plans import keyed

CASES = [
    (keyed.doubled_global_sum, keyed.DOUBLED_GLOBAL_SUM_SQL),
    (keyed.global_running_sum, keyed.GLOBAL_RUNNING_SUM_SQL),
    (keyed.key_running_sum, keyed.KEY_RUNNING_SUM_SQL),
    (keyed.parity_running_sum, keyed.PARITY_RUNNING_SUM_SQL),
    (keyed.count_window_average, keyed.COUNT_WINDOW_AVERAGE_SQL),
    (keyed.count_window_average_ttl_batch, keyed.COUNT_WINDOW_AVERAGE_TTL_SQL),
    (keyed.monotonic_event_time, keyed.MONOTONIC_EVENT_TIME_SQL),
    (keyed.event_time_parity_sum, keyed.EVENT_TIME_PARITY_SUM_SQL),
    (keyed.processing_time_parity_sum, keyed.PROCESSING_TIME_PARITY_SUM_SQL),
    (keyed.key_activity_sessions, keyed.KEY_ACTIVITY_SESSIONS_SQL),
    (keyed.arrival_fired_window, keyed.ARRIVAL_FIRED_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_sessions_of_parts_join_in_any_order(spark):
    times = [0, 9, 18, 28, 37, 37, 60, 70, 79, 200]
    spans = spark.createDataFrame([(1, t, t, 1, t) for t in times], "key long, first long, last long, rows long, sum long")
    whole = sorted(map(tuple, merged_sessions(spans, key="key", gap=10).collect()))
    assert whole == [(1, 0, 18, 3, 27), (1, 28, 37, 3, 102), (1, 60, 60, 1, 60), (1, 70, 79, 2, 149), (1, 200, 200, 1, 200)]
    odd = F.col("first") % 2 == 1
    parts = merged_sessions(spans.filter(odd), key="key", gap=10).union(merged_sessions(spans.filter(~odd), key="key", gap=10))
    assert sorted(map(tuple, merged_sessions(parts, key="key", gap=10).collect())) == whole
