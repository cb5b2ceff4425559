import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from eventide.plans import changes
from eventide.streaming.runner import await_done

CASES = [
    (changes.binlog_row_changes, changes.BINLOG_ROW_CHANGES_SQL),
    (changes.change_message_decode, changes.CHANGE_MESSAGE_DECODE_SQL),
    (changes.replicate_batch, changes.REPLICATE_USER_CHANGES_SQL),
    (changes.replicate_user_changes, changes.REPLICATE_USER_CHANGES_SQL),
    (changes.binlog_replica_end_to_end, changes.BINLOG_REPLICA_END_TO_END_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert assert_same(job(spark, base), base, sql) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_messages_match_sql_as_json(spark, folder):
    import json

    from compare import duck_rows
    base = data_dir(folder)
    got = changes.binlog_to_topic(spark, base)
    cols, want = duck_rows(base, changes.BINLOG_TO_TOPIC_SQL)
    assert got.columns == cols

    def norm(rows):
        return sorted((r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in rows)
    assert norm(got.collect()) == norm(want)
    assert len(want) > 0


def test_replay_of_fixture_log(spark):
    # Made-up change messages: insert, insert, update, delete, update after
    # delete, update of a never-inserted user, and an unknown operation.
    ops = [("INSERT", 1, "ann", 30), ("INSERT", 2, "bo", 40), ("UPDATE", 1, "ann", 31),
           ("DELETE", 2, "bo", 40), ("UPDATE", 2, "bo", 41), ("UPDATE", 3, "cy", 20), ("ALTER", 1, "x", 0)]
    import json
    rows = []
    for i, (op, uid, name, age) in enumerate(ops):
        value = json.dumps({"base_info": f"mysql-bin.000001-{100 + i}-shop-1600000000000-{op}",
                            "userId": str(uid), "userName": name, "userAge": str(age)})
        rows.append((0, i, value))
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string") \
        .withColumn("kafka_ts", F.current_timestamp())
    replica = changes.replica_of(changes.newest_changes(messages))
    assert [tuple(r) for r in replica.collect()] == [(1, "ann", 31)]


def test_lagging_partitions_and_late_copies(spark, tmp_path):
    # The topic's partitions arrive one after another, hours apart, then the first one again, with a stop in between.
    base = data_dir("odd")
    messages = spark.read.parquet(f"{base}/change_messages.parquet")
    whole = sorted(map(tuple, changes.replicate_batch(spark, base).collect()), key=str)
    landing, log, checkpoint = (str(tmp_path / name) for name in ("landing", "log", "checkpoint"))
    partitions = sorted(r[0] for r in messages.select("kafka_partition").distinct().collect())
    for partition in [*partitions, partitions[0]]:
        part = messages.filter(F.col("kafka_partition") == partition)
        part.coalesce(1).write.mode("append").parquet(landing)
        if partition % 3 == 0:
            await_done(changes.start_replication(spark.readStream.schema(messages.schema).parquet(landing), log, checkpoint))
    await_done(changes.start_replication(spark.readStream.schema(messages.schema).parquet(landing), log, checkpoint))
    assert sorted(map(tuple, changes.replica_of(spark.read.parquet(log)).collect()), key=str) == whole


def test_only_whole_json_objects_decode(spark):
    from eventide.operators.cdc import decode_messages
    # Made-up messages: one that is right, then ones that must be set aside.
    good = '{"base_info":"db-00-bin.1-17-shop-99-INSERT","userId":"5","userName":"ann","userAge":"x"}'
    bad = [good + " x", good + good, f"{good},{good}", good.replace('"', "'"), good.replace("-17-", "-" + "9" * 20 + "-"),
           good.replace("-99-", "-" + "9" * 20 + "-"), good.replace('"5"', '"5\\n"'), good.replace("INSERT", "INSERT\\n-"),
           f"[{good}]", good + "],[" + good, "", "heartbeat", "null", None, '{"userId":"5"}', good.replace('"5"', '"5.0"')]
    decoded, aside = decode_messages(spark.createDataFrame([(v,) for v in [good, *bad]], "value string"))
    assert [(r.file, r.log_offset, r.user_id, r.user_age) for r in decoded.collect()] == [("db-00-bin.1", 17, 5, None)]
    assert aside.count() == len(bad)


def test_merge_rows_from_state(spark):
    from eventide.operators.cdc import merge_rows, replica_state
    # Made-up decoded changes for three users, in log position order.
    rows = [(1, "f", 1, "INSERT", 1, "ann", 30), (2, "f", 2, "UPDATE", 1, "ann", 31),
            (3, "f", 3, "INSERT", 2, "bo", 40), (4, "f", 4, "DELETE", 2, "bo", 40),
            (5, "f", 5, "UPDATE", 3, "cy", 20)]
    changes_df = spark.createDataFrame(rows, "p long, file string, log_offset long, op string, "
                                             "user_id long, user_name string, user_age int")
    state = replica_state(changes_df, key="user_id", position=["file", "log_offset"], values=["user_name", "user_age"])
    got = sorted(tuple(r) for r in merge_rows(state, key="user_id", values=["user_name", "user_age"]).collect())
    assert got == [(1, "ann", 31, "upsert"), (2, "bo", 40, "delete")]


def test_merge_states_any_order(spark):
    from eventide.operators.cdc import merge_states, replica_rows, replica_state
    rows = [(1, "f", 1, "INSERT", 1, "ann", 30), (2, "f", 2, "UPDATE", 1, "ann", 31),
            (3, "f", 3, "DELETE", 1, "ann", 31), (4, "f", 4, "INSERT", 1, "ann", 32)]
    schema = "p long, file string, log_offset long, op string, user_id long, user_name string, user_age int"
    whole = spark.createDataFrame(rows, schema)
    args = dict(key="user_id", position=["file", "log_offset"], values=["user_name", "user_age"])
    late_first = merge_states(replica_state(whole.filter("p >= 3"), **args),
                              replica_state(whole.filter("p < 3"), **args), "user_id")
    again = merge_states(late_first, replica_state(whole.filter("p < 3"), **args), "user_id")
    for state in (late_first, again):
        assert [tuple(r) for r in replica_rows(state, key="user_id", values=["user_name", "user_age"]).collect()] \
            == [(1, "ann", 32)]


def test_merge_statement_shape():
    from eventide.sources.jdbc import merge_statement
    sql = merge_statement("replica", "replica_staging", ["user_id"], ["user_id", "user_name", "user_age"])
    assert sql.startswith("MERGE INTO replica t USING replica_staging s ON t.user_id = s.user_id")
    assert "WHEN MATCHED AND s.op = 'delete' THEN DELETE" in sql
    assert "UPDATE SET user_name = s.user_name, user_age = s.user_age" in sql
    assert "WHEN NOT MATCHED AND s.op = 'upsert' THEN INSERT (user_id, user_name, user_age)" in sql
