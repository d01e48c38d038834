"""Warehouse tables: append, overwrite, audited loads, widening appends and merges.

A :class:`WarehouseTable` is either a catalog table (``name``) or a folder
of files in a given format (``path``).  Catalog tables go through
``saveAsTable``; folders through ``save``.  Parquet is the default format.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.session import cut_lineage
from ordermill.sources.jdbc import JdbcConnection, database_tables


@dataclass(frozen=True)
class WarehouseTable:
    name: str | None = None
    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.name is None) == (self.path is None):
            raise ValueError("give exactly one of name or path")

    def describe(self) -> str:
        return self.name or self.path

    def child(self, table: str) -> WarehouseTable:
        """The table of that name in this catalog database or folder."""
        if self.name:
            return replace(self, name=f"{self.name}.`{table}`")
        return replace(self, path=f"{self.path.rstrip('/')}/{table}")


#: Formats whose ``path`` is a folder of files; the path of other formats means what their connector says.
FILE_FORMATS = {"parquet", "orc", "csv", "json", "text", "avro", "xml"}


def _path_exists(spark: SparkSession, path: str) -> bool | None:
    """Ask the Hadoop file system whether ``path`` exists; None where that is not reachable."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        return None


def exists(spark: SparkSession, table: WarehouseTable) -> bool:
    if table.name:
        return spark.catalog.tableExists(table.name)
    if table.format.lower() in FILE_FORMATS and _path_exists(spark, table.path) is False:
        return False
    try:
        read(spark, table).schema
        return True
    except AnalysisException:
        return False
    except Py4JJavaError:
        if table.format.lower() != "jdbc":
            raise
        # The database answers that there is no such table, or it cannot be reached, which raises again here.
        database_tables(spark, JdbcConnection(url=table.options["url"], options=table.options))
        return False


def read(spark: SparkSession, table: WarehouseTable, merge_schema: bool = False) -> DataFrame:
    """The table's rows; ``merge_schema`` reads a folder whose files gained columns over time."""
    if table.name:
        return spark.table(table.name)
    reader = spark.read.format(table.format).options(**table.options)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(table.path)


def row_count(spark: SparkSession, table: WarehouseTable) -> int:
    """Rows in the table; 0 when it does not exist yet."""
    return read(spark, table).count() if exists(spark, table) else 0


def _write(df: DataFrame, table: WarehouseTable, mode: str, partition_by: list[str] | None = None, **opts) -> None:
    writer = df.write.mode(mode).format(table.format).options(**table.options).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table.name:
        writer.saveAsTable(table.name)
    else:
        writer.save(table.path)


def append(df: DataFrame, table: WarehouseTable, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table if it is missing.  A rerun appends the rows again."""
    _write(df, table, "append", partition_by)


def overwrite(df: DataFrame, table: WarehouseTable, reads_target: bool = False, partition_by=None) -> None:
    """Replace all rows of the table.

    When ``df`` is computed from the table itself, set ``reads_target``: the
    rows are first checkpointed so that the overwrite does not delete its own
    input.
    """
    _write(cut_lineage(df) if reads_target else df, table, "overwrite", partition_by)


DYNAMIC = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, table: WarehouseTable, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions are left as they are."""
    spark = df.sparkSession
    if not table.name or not exists(spark, table):
        _write(df, table, "overwrite", partition_by, partitionOverwriteMode="dynamic")
        return
    before = spark.conf.get(DYNAMIC)
    try:
        spark.conf.set(DYNAMIC, "dynamic")  # an insert into a catalog table knows no such option
        df.select(read(spark, table).columns).write.mode("overwrite").insertInto(table.name)
    finally:
        spark.conf.set(DYNAMIC, before)


def replace_partition(df: DataFrame, table: WarehouseTable, column: str, value: str) -> None:
    """Let the rows of ``df`` be all that the partition ``column = value`` holds, also if there are none.

    ``df`` has no partition column, and the table no other one.
    """
    if table.name:
        columns = [c for c in read(df.sparkSession, table).columns if c != column]
        quoted = value.replace("\\", "\\\\").replace("'", "\\'")
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table.name} PARTITION (`{column}` = '{quoted}') SELECT * FROM {{rows}}", rows=df.select(columns)
        )
        return
    df.write.mode("overwrite").format(table.format).options(**table.options).save(f"{table.path.rstrip('/')}/{column}={value}")


def audited_append(spark: SparkSession, df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Append and report ``previous_rows``, ``loaded_rows`` and ``total_rows`` as one row.

    ``loaded_rows`` is counted by the write itself (an observed metric), so it
    stays right even when another writer appends at the same time; the total
    is the table's count afterwards.
    """
    previous = row_count(spark, table)
    obs = Observation("load")
    append(df.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    loaded = int(obs.get["rows"])
    total = row_count(spark, table)
    return spark.createDataFrame(
        [(previous, loaded, total)], "previous_rows bigint, loaded_rows bigint, total_rows bigint"
    )


def append_widening(spark: SparkSession, df: DataFrame, table: WarehouseTable) -> None:
    """Append rows that may carry columns the table lacks, adding those columns first.

    Catalog tables get ``ALTER TABLE ... ADD COLUMNS``; folder tables take the
    new files as they are and are read back with schema merging.  Columns of
    the table missing from ``df`` are filled with nulls.
    """
    if not exists(spark, table):
        append(df, table)
        return
    current = read(spark, table, merge_schema=not table.name).schema
    have = {f.name for f in current.fields}
    new_fields = [f for f in df.schema.fields if f.name not in have]
    if table.name and new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {table.name} ADD COLUMNS ({cols})")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in current.fields if f.name not in df.columns]
    widened = df.select("*", *missing)
    ordered = widened.select(*[f.name for f in current.fields], *[f.name for f in new_fields])
    append(ordered, table)


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table: WarehouseTable,
    key: str | list[str],
    deletes: DataFrame | None = None,
) -> None:
    """Upsert: a new key inserts its row, a known key replaces the stored row.

    ``key`` is a column or a list of columns.  ``updates`` is first reduced
    to one row per key (a null key is a key like any other).  Keys listed in
    ``deletes`` (a DataFrame of the key columns) are removed.  The merged
    table is the stored rows whose key is not touched, plus the updates; it
    is checkpointed and then written over the table, so a rerun with the same
    updates leaves the same contents.

    Every merge rewrites the table.  For small, frequent changes to a large
    table use :func:`append_changes`.
    """
    keys_cols = [key] if isinstance(key, str) else list(key)
    latest = updates.dropDuplicates(keys_cols)
    if not exists(spark, table):
        overwrite(latest, table)
        return
    stored = read(spark, table)
    touched = latest.select(*keys_cols)
    if deletes is not None:
        touched = touched.unionByName(deletes.select(*keys_cols))
    touched = touched.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(keys_cols)])
    cond = None
    for i, c in enumerate(keys_cols):
        term = stored[c].eqNullSafe(touched[f"__k{i}"])
        cond = term if cond is None else cond & term
    kept = stored.join(touched, cond, "left_anti")
    overwrite(kept.unionByName(latest.select(*stored.columns)), table, reads_target=True)


#: Columns that a change table has beside those of its rows.
VERSION, DELETED = "__version", "__deleted"


def append_changes(
    updates: DataFrame, table: WarehouseTable, key: str | list[str], version: int, deletes: DataFrame | None = None
) -> None:
    """Add one batch of changes to a change table: new rows for keys, and keys that are deleted.

    The batch costs as much as it holds, whatever the size of the table:
    nothing stored is read, replaced or removed, so a stop at any point loses no
    row.  :func:`read_latest` gives the current rows.  ``version`` grows from
    batch to batch; a batch that is repeated under its version changes nothing.
    ``updates`` is reduced to one row per key, and a key both updated and
    deleted in one batch is updated.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = updates.dropDuplicates(keys).withColumn(DELETED, F.lit(False))
    if deletes is not None:
        gone = deletes.select(*keys).withColumn(DELETED, F.lit(True))
        rows = rows.unionByName(gone, allowMissingColumns=True)
    append(rows.withColumn(VERSION, F.lit(version).cast("bigint")), table)


def _latest_changes(spark: SparkSession, table: WarehouseTable, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    changes = read(spark, table)
    newest = F.max_by(F.struct(*changes.columns), F.struct(F.col(VERSION), ~F.col(DELETED)))
    return changes.groupBy(*keys).agg(newest.alias("__row")).select("__row.*").where(~F.col(DELETED))


def read_latest(spark: SparkSession, table: WarehouseTable, key: str | list[str]) -> DataFrame:
    """Current rows of a change table: the latest of each key, without deleted ones.  A null key is a key like any other."""
    return _latest_changes(spark, table, key).drop(VERSION, DELETED)


def compact_changes(spark: SparkSession, table: WarehouseTable, key: str | list[str], into: WarehouseTable) -> None:
    """Write the current rows of a change table to the new change table ``into``, without what they replaced.

    Run it while no job writes to ``table``, then let the jobs continue with
    ``into``.  ``table`` is left as it is.
    """
    if exists(spark, into):
        raise ValueError(f"{into.describe()} exists already")
    append(_latest_changes(spark, table, key), into)
