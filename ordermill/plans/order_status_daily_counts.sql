-- Orders per calendar day and normalised status.
SELECT CAST(order_date AS DATE) AS order_day,
       nullif(upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS status,
       count(*) AS orders
FROM shop_orders
GROUP BY 1, 2
