-- Per known customer: orders, first and last order date, lines and line revenue.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), per_orders AS (
  SELECT order_customer_id, count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order
  FROM shop_orders WHERE order_customer_id IS NOT NULL GROUP BY order_customer_id
), per_lines AS (
  SELECT o.order_customer_id, count(*) AS lines, sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))) AS revenue
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  WHERE o.order_customer_id IS NOT NULL GROUP BY o.order_customer_id
)
SELECT p.order_customer_id, p.orders, p.first_order, p.last_order,
       coalesce(l.lines, 0) AS lines, CAST(coalesce(l.revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM per_orders p LEFT JOIN per_lines l ON p.order_customer_id = l.order_customer_id
