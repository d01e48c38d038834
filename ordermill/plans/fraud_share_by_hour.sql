-- Per hour of day: dated orders, suspected-fraud orders and their share.
SELECT CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'SUSPECTED_FRAUD')
         AS fraud_orders,
       CAST(count(*) FILTER (WHERE upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'SUSPECTED_FRAUD')
         AS DOUBLE) / count(*) AS fraud_share
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY 1
