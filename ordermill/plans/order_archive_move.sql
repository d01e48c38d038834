-- Orders dated before 2022 and their item rows are in the archive, all others in the live tables.
WITH old AS (
  SELECT order_id FROM shop_orders
  WHERE order_date < TIMESTAMP '2022-01-01' AND CAST(order_date AS DATE) <> DATE '1970-01-01'
)
SELECT 'shop_orders' AS table_name, order_id AS row_id,
       CASE WHEN order_id IN (SELECT order_id FROM old) THEN 'archive' ELSE 'live' END AS place, count(*) AS row_count
FROM shop_orders GROUP BY ALL
UNION ALL
SELECT 'order_items', order_item_id,
       CASE WHEN coalesce(order_item_order_id IN (SELECT order_id FROM old), false) THEN 'archive' ELSE 'live' END, count(*)
FROM order_items GROUP BY ALL
