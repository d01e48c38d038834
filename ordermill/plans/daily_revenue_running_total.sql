-- Daily line revenue and its running total.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), daily AS (
  SELECT CAST(o.order_date AS DATE) AS order_day,
         CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  WHERE o.order_date IS NOT NULL
  GROUP BY CAST(o.order_date AS DATE)
)
SELECT order_day, revenue, CAST(sum(revenue) OVER (ORDER BY order_day) AS DECIMAL(28,2)) AS running_revenue
FROM daily
