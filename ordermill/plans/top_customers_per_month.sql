-- The three customers with the most line revenue per month.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), monthly AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, o.order_customer_id,
         CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  WHERE o.order_date IS NOT NULL AND o.order_customer_id IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, order_customer_id) AS rank,
         order_customer_id, revenue
  FROM monthly
)
SELECT month, CAST(rank AS INTEGER) AS rank, order_customer_id, revenue FROM ranked WHERE rank <= 3
