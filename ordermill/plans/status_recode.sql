-- Every order with PROCESSING recoded to Waiting.
SELECT order_id, order_status,
       CASE WHEN order_status = 'PROCESSING' THEN 'Waiting' ELSE order_status END AS order_status_updated
FROM shop_orders
