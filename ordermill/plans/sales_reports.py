"""The wholesale sales report: typing, quarantine and reports.

The report arrives as text.  :func:`type_sale_report` keeps one row per
report_index (repeated rows are exact copies), parses every field and splits
the rows into typed rows and quarantined rows that carry a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.csv_format import read_options
from ordermill.functions.sales import (
    clean_customer,
    clean_size,
    parse_amount,
    parse_index,
    parse_pieces,
    parse_sale_day,
)
from ordermill.functions.time import month_label
from ordermill.operators.ranking import top_k
from ordermill.session import cut_lineage, scratch_path
from ordermill.sinks.csv import csv_export
from ordermill.sinks.warehouse import WarehouseTable, overwrite, read
from ordermill.tables import read_table

TYPED_COLUMNS = ["sale_index", "sale_date", "customer", "style", "sku", "size", "pcs", "rate", "gross_amt"]

# The field checks in the order they are reported; a row gets the reason of
# the first field that fails.
_CHECKS = [
    ("sale_index", "bad_report_index"),
    ("sale_date", "bad_sale_day"),
    ("pcs", "bad_pieces"),
    ("rate", "bad_unit_rate"),
    ("gross_amt", "bad_gross_amount"),
]


def parse_sale_rows(raw: DataFrame) -> DataFrame:
    """Raw report rows with the typed columns and a ``reason`` (null when the row is valid)."""
    parsed = raw.withColumns(
        {
            "sale_index": parse_index("report_index"),
            "sale_date": parse_sale_day("sale_day"),
            "customer": clean_customer("customer_name"),
            "style": F.col("style_code"),
            "sku": F.col("sku_code"),
            "size": clean_size("size_label"),
            "pcs": parse_pieces("pieces"),
            "rate": parse_amount("unit_rate", 12),
            "gross_amt": parse_amount("gross_amount", 14, currency_prefix=True),
        }
    )
    reason = F.lit(None).cast("string")
    for col, why in reversed(_CHECKS):
        reason = F.when(F.col(col).isNull(), F.lit(why)).otherwise(reason)
    return parsed.withColumn("reason", reason)


def type_sale_report(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows with a reason), one row per report_index."""
    parsed = parse_sale_rows(raw.dropDuplicates(["report_index"]))
    typed = parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    quarantined = parsed.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return typed, quarantined


def typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid typed sales rows (not written anywhere)."""
    typed, _ = type_sale_report(read_table(spark, tables_dir, "sale_report"))
    return typed


def load_typed_sale_report(
    spark: SparkSession, raw: DataFrame, target: WarehouseTable, quarantine: WarehouseTable
) -> DataFrame:
    """Write the typed rows and the quarantine; return the typed table as stored.

    The parse runs once: the parsed rows are checkpointed and both tables are
    written from that copy.
    """
    parsed = cut_lineage(parse_sale_rows(raw.dropDuplicates(["report_index"])))
    overwrite(parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS), target)
    overwrite(parsed.where(F.col("reason").isNotNull()).select(*raw.columns, "reason"), quarantine)
    return read(spark, target)


def sale_report_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sales table (one row per sale_index); unparseable rows go to a quarantine table."""
    root = scratch_path(spark, "sale_report_typed")
    target = WarehouseTable(path=f"{root}/typed")
    quarantine = WarehouseTable(path=f"{root}/quarantine")
    return load_typed_sale_report(spark, read_table(spark, tables_dir, "sale_report"), target, quarantine)


def sale_report_monthly_customer_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, pieces and gross amount per sale month and customer."""
    typed = typed_sales(spark, tables_dir)
    return typed.groupBy(month_label("sale_date").alias("sale_month"), "customer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("pcs").cast("bigint")).alias("pcs_total"),
        F.sum("gross_amt").cast("decimal(22,2)").alias("gross_total"),
    )


def sale_report_daily_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces and gross amount per sale day and size."""
    return typed_sales(spark, tables_dir).groupBy("sale_date", "size").agg(
        F.sum(F.col("pcs").cast("bigint")).alias("pcs_total"),
        F.sum("gross_amt").cast("decimal(22,2)").alias("gross_total"),
    )


def sale_report_top_styles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` styles with the most pieces sold (ties by style)."""
    typed = typed_sales(spark, tables_dir).where(F.col("style").isNotNull())
    per_style = typed.groupBy("style").agg(
        F.sum(F.col("pcs").cast("bigint")).alias("pcs_total"),
        F.sum("gross_amt").cast("decimal(22,2)").alias("gross_total"),
    )
    return top_k(per_style, k, [F.desc("pcs_total"), F.asc("style")])


def sale_gross_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales rows whose gross amount differs from pieces times rate."""
    typed = typed_sales(spark, tables_dir)
    expected = (F.col("pcs").cast("decimal(10,0)") * F.col("rate")).cast("decimal(24,2)")
    checked = typed.select("sale_index", "pcs", "rate", "gross_amt", expected.alias("expected_gross"))
    return checked.where(F.col("gross_amt") != F.col("expected_gross")).withColumn(
        "difference", (F.col("gross_amt") - F.col("expected_gross")).cast("decimal(25,2)")
    )


STATEMENT_SCHEMA = (
    "customer string, line_no bigint, sale_index bigint, sale_date date, style string, pcs int, "
    "gross_amt decimal(14,2), running_gross decimal(28,2)"
)


def export_statements(sales: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with one headed CSV file per customer: typed sales by date, with a running balance.

    Each file lies in a folder named after the customer, with a digest that
    keeps alike names apart.  Rows without a customer are left out.  One shuffle
    brings a customer's rows together and sorts them, spilling to disk where they
    exceed memory; the balance and the file follow this order, row by row.
    """
    name = F.substring(F.regexp_replace(F.lower("customer"), "[^a-z0-9]+", "-"), 1, 40)
    # Never null, so that Spark writes the rows as they are sorted and does not sort again by folder alone.
    folder = F.coalesce(F.concat_ws("_", name, F.md5(F.col("customer").cast("binary"))), F.lit(""))
    rows = sales.where(F.col("customer") != "").withColumn("statement", folder)
    by_date = Window.partitionBy("statement").orderBy("sale_date", "sale_index")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = rows.select(
        "statement",
        "customer",
        F.row_number().over(by_date).cast("bigint").alias("line_no"),
        "sale_index",
        "sale_date",
        "style",
        "pcs",
        "gross_amt",
        F.sum("gross_amt").over(so_far).cast("decimal(28,2)").alias("running_gross"),
    )
    csv_export(lines, path, partition_by=["statement"])


def customer_statement_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers' statements as exported to CSV, read back with their declared types."""
    path = scratch_path(spark, "customer_statements")
    export_statements(typed_sales(spark, tables_dir), path)
    written = spark.read.schema(STATEMENT_SCHEMA + ", statement string").options(**read_options(multi_line=True)).csv(path)
    return written.drop("statement")
