-- Per calendar day: distinct orders and line revenue in INR and USD.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), daily AS (
  SELECT CAST(o.order_date AS DATE) AS order_day, count(DISTINCT o.order_id) AS orders,
         CAST(sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue_inr
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  GROUP BY 1
)
SELECT order_day, orders, revenue_inr, CAST(revenue_inr AS DOUBLE) / 80.0 AS revenue_usd FROM daily
