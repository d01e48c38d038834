-- Daily line revenue and its seven-calendar-day trailing average.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), daily AS (
  SELECT CAST(o.order_date AS DATE) AS order_day,
         CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  WHERE o.order_date IS NOT NULL
  GROUP BY CAST(o.order_date AS DATE)
)
SELECT a.order_day, a.revenue, CAST(sum(b.revenue) AS DOUBLE) / 7.0 AS avg_7d
FROM daily a JOIN daily b ON b.order_day BETWEEN a.order_day - INTERVAL 6 DAY AND a.order_day
GROUP BY a.order_day, a.revenue
