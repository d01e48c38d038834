-- Orders and revenue per month and value band in USD.
WITH totals AS (
  SELECT order_item_order_id AS order_id, sum(CAST(order_item_subtotal AS DECIMAL(12,2))) AS total
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
)
SELECT strftime(o.order_date, '%Y-%m') AS month,
       CASE WHEN total < 2000 THEN 'small' WHEN total < 8000 THEN 'medium' WHEN total >= 8000 THEN 'large' END AS band,
       count(*) AS orders, CAST(sum(total) AS DECIMAL(22,2)) AS revenue_inr
FROM shop_orders o LEFT JOIN totals t USING (order_id)
GROUP BY 1, 2
