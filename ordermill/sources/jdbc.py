"""JDBC database reads.

A :class:`JdbcConnection` carries the URL, driver class and any other
connection options (user, password, ...).  The caller supplies them; nothing
is hard-coded and nothing is logged.

Reads of large tables should be split into key ranges with
``partition_column``: the bounds are found with one ``min``/``max`` query run
by the database, and Spark then issues one range query per partition.  The
first and last ranges are open-ended (and the first also takes null keys), so
every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    driver: str | None = None
    options: dict = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"url": self.url, **{k: str(v) for k, v in self.options.items()}}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def quote(name: str) -> str:
    """A column or table name quoted for SQL text sent to the database."""
    return '"' + name.replace('"', '""') + '"'


def _reader(spark: SparkSession, conn: JdbcConnection, fetch_size: int | None):
    reader = spark.read.format("jdbc").options(**conn.reader_options()).option("preferTimestampNTZ", "true")
    if fetch_size:
        reader = reader.option("fetchsize", str(fetch_size))
    return reader


def source_query_scan(spark: SparkSession, conn: JdbcConnection, sql: str, fetch_size: int | None = None) -> DataFrame:
    """Have the database run ``sql`` and read its result (one partition)."""
    return _reader(spark, conn, fetch_size).option("query", sql).load()


def database_tables(spark: SparkSession, conn: JdbcConnection) -> list[str]:
    """Names of the user tables that the connection sees, from the database's own metadata."""
    catalog = f"database_{uuid.uuid4().hex}"
    settings = {f"spark.sql.catalog.{catalog}": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"}
    settings |= {f"spark.sql.catalog.{catalog}.{k}": v for k, v in conn.reader_options().items()}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {catalog}").collect())
    finally:
        for name in settings:
            spark.conf.unset(name)


def key_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple:
    """(min, max) of a numeric column, computed by the database; one small row comes back."""
    sql = f"SELECT MIN({quote(column)}) AS lo, MAX({quote(column)}) AS hi FROM {table}"
    row = source_query_scan(spark, conn, sql).collect()[0]
    return row[0], row[1]


def jdbc_table_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = 10_000,
    push_down_predicate: bool = True,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a table with the database's schema, optionally in parallel key ranges.

    Filters on the result become part of each range's query.  ``bounds`` are
    the least and greatest key if the caller knows them, for example because it
    filters on the key; they place the ranges and leave no row out.
    """
    reader = _reader(spark, conn, fetch_size).option("dbtable", table)
    if not push_down_predicate:
        reader = reader.option("pushDownPredicate", "false")
    if partition_column and (num_partitions or 0) > 1:
        lo, hi = bounds or key_bounds(spark, conn, table, partition_column)
        if lo is not None and hi is not None and hi > lo:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()
