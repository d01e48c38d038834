-- Orders per customer and calendar day.
SELECT order_customer_id, CAST(order_date AS DATE) AS order_day, count(*) AS orders
FROM shop_orders
GROUP BY order_customer_id, CAST(order_date AS DATE)
