"""Each report with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows, tables_dir
from ordermill.plans.catalog import REPORTS
from ordermill.plans.checks import reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if n in REPORTS]
ORDERED = {"daily_orders_revenue"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, scale):
    tables = tables_dir(scale)
    df = REPORTS[name](spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)


def test_every_reference_sql_has_a_report():
    assert set(reference_sql_names()) <= set(REPORTS)
