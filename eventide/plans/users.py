"""Jobs about users over time, from the binlog of the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.history import in_force, row_versions
from eventide.plans.changes import (
    BINLOG_REPLICA_END_TO_END_SQL, REPLICATE_USER_CHANGES_SQL, USER_VALUES, binlog_replica_end_to_end,
    decoded_in_log_order, replicate_batch, user_messages,
)
from eventide.sources.tables import read_table


def user_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every user, with the time span (ms) that it held."""
    changes = decoded_in_log_order(user_messages(read_table(spark, base_dir, "change_log")))
    return row_versions(changes, key="user_id", position=("file", "offset", "row_index"), values=USER_VALUES,
                        time="execute_ms")


_VERSIONS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ON (file, "offset") * FROM change_log
                     WHERE entry_type = 'ROWDATA' AND tbl = 'user_profile'),
r AS (SELECT file, "offset", op, execute_ms, unnest(rows) AS row,
             unnest(generate_series(0, len(rows) - 1)) AS row_index FROM e),
img AS (SELECT *, CASE WHEN op IN ('INSERT', 'UPDATE') THEN row.after ELSE row.before END AS cols FROM r),
cells AS (SELECT *, list_filter(cols, lambda x: x.name = 'userId')[1].value AS uid,
                 list_filter(cols, lambda x: x.name = 'userName')[1].value AS user_name,
                 list_filter(cols, lambda x: x.name = 'userAge')[1].value AS age FROM img),
changes AS (
  SELECT TRY_CAST(uid AS BIGINT) AS user_id, op, user_name,
         CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS user_age,
         ROW_NUMBER() OVER (PARTITION BY TRY_CAST(uid AS BIGINT) ORDER BY file, "offset", row_index) AS n,
         MAX(execute_ms) OVER (PARTITION BY TRY_CAST(uid AS BIGINT) ORDER BY file, "offset", row_index) AS t
  FROM cells WHERE regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
),
-- Walk each user's changes one by one: is the user present, with which values, in which version?
walk AS (
  SELECT user_id, 0::BIGINT AS n, false AS present, NULL::VARCHAR AS user_name, NULL::INTEGER AS user_age,
         0 AS version, false AS opened, false AS closed, NULL::BIGINT AS t
  FROM (SELECT DISTINCT user_id FROM changes)
  UNION ALL
  SELECT user_id, n, CASE WHEN sets THEN true WHEN op = 'DELETE' THEN false ELSE present END,
         CASE WHEN sets THEN new_name ELSE user_name END, CASE WHEN sets THEN new_age ELSE user_age END,
         version + CASE WHEN sets AND NOT same THEN 1 ELSE 0 END, sets AND NOT same,
         present AND (op = 'DELETE' OR (sets AND NOT same)), t
  FROM (SELECT w.user_id, c.n, w.present, w.user_name, w.user_age, w.version, c.op, c.t,
               c.user_name AS new_name, c.user_age AS new_age,
               c.op = 'INSERT' OR (c.op = 'UPDATE' AND w.present) AS sets,
               w.present AND c.user_name IS NOT DISTINCT FROM w.user_name
                         AND c.user_age IS NOT DISTINCT FROM w.user_age AS same
        FROM walk w JOIN changes c ON c.user_id = w.user_id AND c.n = w.n + 1)
),
versions AS (
  SELECT o.user_id, o.version, o.user_name, o.user_age, o.t AS valid_from,
         (SELECT arg_min(c.t, c.n) FROM walk c WHERE c.user_id = o.user_id AND c.n > o.n AND c.closed) AS valid_to
  FROM walk o WHERE o.opened
)"""

USER_CHANGE_HISTORY_SQL = _VERSIONS_SQL + "\nSELECT * FROM versions\n"


def order_buyer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with its buyer's profile as it was when the order was placed."""
    micros = {name: F.col(name) * 1000 for name in ("valid_from", "valid_to")}
    orders = read_table(spark, base_dir, "order_detail").select(
        "id", F.col("consumer_id").alias("user_id"), F.unix_micros("created_at").alias("at"))
    placed = in_force(orders, user_change_history(spark, base_dir).withColumns(micros), key="user_id", at="at",
                      row_id="id", values=("version", *USER_VALUES))
    return placed.withColumnRenamed("user_id", "consumer_id")


ORDER_BUYER_PROFILE_SQL = _VERSIONS_SQL + """
SELECT o.id, o.consumer_id, v.version, v.user_name, v.user_age
FROM order_detail o LEFT JOIN versions v ON v.user_id = o.consumer_id AND v.valid_from * 1000 <= epoch_us(o.created_at)
  AND (v.valid_to IS NULL OR epoch_us(o.created_at) < v.valid_to * 1000)
"""


def replica_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users that differ between the binlog's table and the replica fed by the change topic."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("user_id", F.struct(F.col("user_name").alias("name"), F.col("user_age").alias("age")).alias(name))

    both = side(binlog_replica_end_to_end(spark, base_dir), "source").join(
        side(replicate_batch(spark, base_dir), "replica"), "user_id", "full")
    status = (F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("different"))
    return both.filter(~F.col("source").eqNullSafe(F.col("replica"))).select(
        "user_id", status.alias("status"), F.col("source.name").alias("source_name"), F.col("source.age").alias("source_age"),
        F.col("replica.name").alias("replica_name"), F.col("replica.age").alias("replica_age"))


REPLICA_RECONCILIATION_SQL = f"""
SELECT user_id, CASE WHEN r.here IS NULL THEN 'missing' WHEN s.here IS NULL THEN 'extra' ELSE 'different' END AS status,
       s.user_name AS source_name, s.user_age AS source_age, r.user_name AS replica_name, r.user_age AS replica_age
FROM (SELECT *, true AS here FROM ({BINLOG_REPLICA_END_TO_END_SQL})) s
FULL JOIN (SELECT *, true AS here FROM ({REPLICATE_USER_CHANGES_SQL})) r USING (user_id)
WHERE s.here IS DISTINCT FROM r.here OR s.user_name IS DISTINCT FROM r.user_name
   OR s.user_age IS DISTINCT FROM r.user_age
"""
