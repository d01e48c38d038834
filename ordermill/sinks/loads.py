"""Audited loads of staged CSV files into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sinks.warehouse import WarehouseTable, audited_append
from ordermill.sources.csv import csv_declared_scan, csv_inferred_scan


def string_schema(columns: list[str]) -> str:
    """A schema of nullable string columns with the given names."""
    return ", ".join(f"`{c}` STRING" for c in columns)


def load_staged_csv(
    spark: SparkSession,
    files: str,
    target: WarehouseTable,
    columns: list[str] | None = None,
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Append every staged headed CSV file matching ``files`` (a path or glob) to ``target``.

    With ``columns`` (all strings) or ``schema`` the fields are bound by
    position and each file's header line is skipped whatever it says;
    without either, names come from the header and types are inferred from
    the values.  Returns one row: ``previous_rows``, ``loaded_rows``,
    ``total_rows``.
    """
    if columns is not None:
        schema = string_schema(columns)
    if schema is not None:
        rows = csv_declared_scan(spark, files, schema, multi_line=multi_line)
    else:
        rows = csv_inferred_scan(spark, files, multi_line=multi_line)
    return audited_append(spark, rows, target)
