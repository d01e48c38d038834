-- Rows, nulls and blank strings per column of the order and item tables.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_customer_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_customer_id IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_status IS NULL) AS null_rows, count(*) FILTER (WHERE order_status IS NOT NULL AND regexp_matches(order_status, '^[ \t\n\x0B\f\r]*$')) AS blank_rows
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_id IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_order_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_order_id IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_product_id' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_product_id IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_quantity' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_quantity IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_subtotal' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_subtotal IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_product_price' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE order_item_product_price IS NULL) AS null_rows, CAST(NULL AS BIGINT) AS blank_rows
FROM order_items
