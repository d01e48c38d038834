-- Line revenue and distinct orders per month, per year and overall.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), j AS (
  SELECT o.order_id, o.order_date, l.order_item_subtotal
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  WHERE o.order_date IS NOT NULL
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       sum(CAST(order_item_subtotal AS DECIMAL(12,2))) AS revenue, count(DISTINCT order_id) AS orders
FROM j
GROUP BY ROLLUP (year(order_date), month(order_date))
