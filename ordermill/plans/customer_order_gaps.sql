-- Each dated order of a known customer with the previous order and the days between them.
WITH o AS (
  SELECT order_id, order_customer_id, order_date,
         lag(order_id) OVER w AS previous_order_id, lag(order_date) OVER w AS previous_date
  FROM shop_orders
  WHERE order_customer_id IS NOT NULL AND order_date IS NOT NULL
  WINDOW w AS (PARTITION BY order_customer_id ORDER BY order_date, order_id)
)
SELECT order_id, order_customer_id, order_date, previous_order_id,
       CAST(date_diff('day', CAST(previous_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS gap_days
FROM o
