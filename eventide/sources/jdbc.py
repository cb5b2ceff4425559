"""Database tables as DataFrames, and change batches applied back to a database.

Reads are split into parallel ranges of a numeric column: each task runs
``SELECT ... WHERE col >= a AND col < b``, so the database streams disjoint
slices and no single connection reads the whole table. Writes go through a
staging table and one ``MERGE`` per batch, so a batch applies in one
transaction and replaying it leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table_ranges(spark: SparkSession, url: str, table: str, *, column: str,
                      num_partitions: int, lower: int | None = None, upper: int | None = None,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table once, split into ``num_partitions`` ranges of ``column``.

    When bounds are not given they are fetched with one ``min``/``max`` query
    that the database answers itself. Rows outside the bounds still land in the
    first or last range, so nothing is lost.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
                  .load().first())
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None:
        # An empty table: one partition is enough.
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=num_partitions,
                           properties=props)


def read_query(spark: SparkSession, url: str, query: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the database (joins, grouping and limits included) and read its result."""
    return spark.read.format("jdbc").options(url=url, **dict(properties or {})).option(
        "query", query).load()


def merge_statement(target: str, staging: str, key: Sequence[str], columns: Sequence[str],
                    op_column: str = "op") -> str:
    """ANSI ``MERGE`` applying one compacted change per key from ``staging``.

    ``op_column`` holds ``upsert`` (insert or replace), ``update`` (change
    only if present) or ``delete``.
    """
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    values = [c for c in columns if c not in key]
    set_clause = ", ".join(f"{c} = s.{c}" for c in values)
    all_cols = ", ".join(columns)
    src_cols = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED AND s.{op_column} = 'delete' THEN DELETE "
        f"WHEN MATCHED AND s.{op_column} IN ('upsert', 'update') THEN UPDATE SET {set_clause} "
        f"WHEN NOT MATCHED AND s.{op_column} = 'upsert' THEN INSERT ({all_cols}) VALUES ({src_cols})"
    )


def apply_batch(batch: DataFrame, spark: SparkSession, url: str, target: str, *,
                key: Sequence[str], columns: Sequence[str], op_column: str = "op",
                properties: Mapping[str, str] | None = None) -> None:
    """Write a compacted change batch to a staging table, then merge it in one transaction."""
    props = dict(properties or {})
    staging = f"{target}_staging"
    batch.select(*columns, F.col(op_column)).write.mode("overwrite").jdbc(url, staging, properties=props)
    statement = merge_statement(target, staging, key, columns, op_column)
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
