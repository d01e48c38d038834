"""Every report of the package by name, for the command line and the test suite.

Each value is a function of ``(spark, tables_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from ordermill.plans import change_feed as cf
from ordermill.plans import estimates as es
from ordermill.plans import load_jobs as lj
from ordermill.plans import models as md
from ordermill.plans import order_analytics as oa
from ordermill.plans import order_reports as orp
from ordermill.plans import sales_reports as sr
from ordermill.plans import tag_reports as tr
from ordermill.plans import upkeep as up

REPORTS = {
    "daily_orders_revenue": orp.daily_orders_revenue,
    "daily_joined_rows": orp.daily_joined_rows,
    "order_load_side_counts": orp.order_load_side_counts,
    "status_recode": orp.status_recode,
    "items_in_usd": orp.items_in_usd,
    "order_date_epoch": orp.order_date_epoch,
    "joined_rows_with_nulls": orp.joined_rows_with_nulls,
    "full_extract_preview": orp.full_extract_preview,
    "order_items_dedupe": orp.order_items_dedupe,
    "order_day_report": orp.order_day_report,
    "tag_frequency": tr.tag_frequency,
    "top_tags_since_year": tr.top_tags_since_year,
    "post_tags_unnested": tr.post_tags_unnested,
    "tags_since_year_filtered": tr.tags_since_year_filtered,
    "tag_posts_by_year": tr.tag_posts_by_year,
    "top_tags_per_year": tr.top_tags_per_year,
    "tag_pair_cooccurrence": tr.tag_pair_cooccurrence,
    "customer_daily_orders": oa.customer_daily_orders,
    "monthly_revenue_rollup": oa.monthly_revenue_rollup,
    "status_month_pivot": oa.status_month_pivot,
    "items_per_order_histogram": oa.items_per_order_histogram,
    "customer_order_summary": oa.customer_order_summary,
    "daily_revenue_running_total": oa.daily_revenue_running_total,
    "daily_revenue_moving_average": oa.daily_revenue_moving_average,
    "top_customers_per_month": oa.top_customers_per_month,
    "product_daily_quantity": oa.product_daily_quantity,
    "top_products_by_revenue": oa.top_products_by_revenue,
    "order_status_daily_counts": oa.order_status_daily_counts,
    "customer_order_gaps": oa.customer_order_gaps,
    "daily_usd_revenue": oa.daily_usd_revenue,
    "order_status_defaults": oa.order_status_defaults,
    "fraud_share_by_hour": oa.fraud_share_by_hour,
    "order_null_audit": oa.order_null_audit,
    "subtotal_mismatch_audit": oa.subtotal_mismatch_audit,
    "people_id_conflicts": oa.people_id_conflicts,
    "customer_repeat_rate": oa.customer_repeat_rate,
    "order_value_bands": oa.order_value_bands,
    "sale_report_typed": sr.sale_report_typed,
    "sale_report_monthly_customer_gross": sr.sale_report_monthly_customer_gross,
    "sale_report_daily_gross": sr.sale_report_daily_gross,
    "sale_report_top_styles": sr.sale_report_top_styles,
    "customer_statement_export": sr.customer_statement_export,
    "sale_gross_mismatch_audit": sr.sale_gross_mismatch_audit,
    "order_report_export": lj.order_report_export,
    "full_order_extract": lj.full_order_extract,
    "warehouse_order_load": lj.warehouse_order_load,
    "warehouse_table_overwrite": lj.warehouse_table_overwrite,
    "people_warehouse_append": lj.people_warehouse_append,
    "rerun_safe_item_load": lj.rerun_safe_item_load,
    "nested_order_load": lj.nested_order_load,
    "orphan_item_quarantine": lj.orphan_item_quarantine,
    "orders_by_day_export": lj.orders_by_day_export,
    "order_archive_move": up.order_archive_move,
    "usd_function_in_sql": lj.usd_function_in_sql,
    "order_changes_upsert": cf.order_changes_upsert,
    "order_status_as_of": cf.order_status_as_of,
    "order_status_transitions": cf.order_status_transitions,
    "late_change_report": cf.late_change_report,
    "order_status_history": cf.order_status_history,
    "order_status_backlog": cf.order_status_backlog,
    "order_changes_daily_volume": cf.order_changes_daily_volume,
    "order_completion_time": cf.order_completion_time,
    "approx_daily_distinct_customers": es.approx_daily_distinct_customers,
    "approx_daily_subtotal_quantiles": es.approx_daily_subtotal_quantiles,
    "approx_top_tags": es.approx_top_tags,
    "approx_monthly_distinct_products": es.approx_monthly_distinct_products,
    "stratified_order_sample": es.stratified_order_sample,
    "tag_graph_components": md.tag_graph_components,
    "tag_graph_pagerank": md.tag_graph_pagerank,
    "frequent_product_sets": md.frequent_product_sets,
    "customer_segments": md.customer_segments,
    "fraud_order_classifier": md.fraud_order_classifier,
    "tag_suggestion_from_title": md.tag_suggestion_from_title,
    "daily_revenue_forecast": md.daily_revenue_forecast,
    "product_recommendations": md.product_recommendations,
}
