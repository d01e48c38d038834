-- Customers by month of their first order, and those with another within 30 days of that day.
WITH used AS (
  SELECT order_customer_id AS customer, CAST(order_date AS DATE) AS day
  FROM shop_orders
  WHERE order_customer_id IS NOT NULL AND CAST(order_date AS DATE) NOT IN (DATE '1970-01-01', DATE '2099-12-31')
), firsts AS (
  SELECT customer, min(day) AS first_day FROM used GROUP BY 1
), early AS (
  SELECT f.customer, f.first_day, count(*) AS orders
  FROM firsts f JOIN used u ON u.customer = f.customer AND u.day <= f.first_day + 30
  GROUP BY 1, 2
)
SELECT strftime(first_day, '%Y-%m') AS first_month, count(*) AS customers, count(*) FILTER (orders >= 2) AS repeat_customers,
       CAST(count(*) FILTER (orders >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM early
GROUP BY 1
