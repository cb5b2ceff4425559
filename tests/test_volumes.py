import pytest
from pyspark.sql import functions as F

from eventide.functions.parse import parse_volume_lines
from eventide.plans import searches, volumes
from compare import assert_same, data_dir

CASES = [
    (volumes.volume_line_parse, volumes.VOLUME_LINE_PARSE_SQL),
    (volumes.volume_spike_pairs, volumes.VOLUME_SPIKE_PAIRS_SQL),
    (volumes.volume_spike_within_replay, volumes.VOLUME_SPIKE_WITHIN_REPLAY_SQL),
    (searches.keyed_search_repeat_batch, searches.KEYED_SEARCH_REPEAT_SQL),
    (searches.keyed_search_repeat, searches.KEYED_SEARCH_REPEAT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_parse_edge_cases(spark):
    # Made-up raw lines covering each parse rule.
    lines = [
        (1, "7,valid,5,2019-10-18 01:00:30"),
        (2, "8,valid,-5"),
        (3, "9,valid, 40,2019-10-18 01:00:30"),
        (4, "10,valid,12.5"),
        (5, "11,valid,99999999999"),
        (6, "12,VALID,3,2019-13-45 01:00:30"),
        (7, "13,valid,3,2019-10-18 01:00:30,extra"),
        (8, ""),
        (9, "garbage"),
        (10, "id,type,volume,date"),
        (11, "14,valid,3,,"),
        (12, ",,7"),
    ]
    df = spark.createDataFrame(lines, "seq long, line string")
    good, bad = parse_volume_lines(df)
    got = {r.seq: (r.event_id, r.type, r.volume, r.event_ms) for r in good.collect()}
    assert got == {
        1: ("7", "valid", 5, 1571360430000),
        2: ("8", "valid", -5, 0),
        6: ("12", "VALID", 3, 0),
        7: ("13", "valid", 3, 1571360430000),
        11: ("14", "valid", 3, 0),
        12: ("", "", 7, 0),
    }
    assert sorted(r.seq for r in bad.collect()) == [3, 4, 5, 8, 9, 10]


def test_spike_fixture(spark):
    # The adjacent-pair example: ids 1..7, id 4 invalid.
    vols = [2, 200, 3, 1, 1, 300, 600]
    rows = [(i, f"{i},{'invalid' if i == 4 else 'valid'},{v}") for i, v in enumerate(vols, start=1)]
    good, _ = parse_volume_lines(spark.createDataFrame(rows, "seq long, line string"))
    pairs = volumes.spike_pairs(good, event_time=False)
    assert sorted((r.first_id, r.second_id) for r in pairs.collect()) == [("1", "2"), ("5", "6")]


def test_spike_within_matches_sql(spark):
    base = data_dir("sf0.01")
    assert assert_same(volumes.volume_spike_within(spark, base), base, volumes.VOLUME_SPIKE_WITHIN_SQL) > 0
