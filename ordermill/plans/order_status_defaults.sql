-- Orders with null or blank statuses set to UNKNOWN.
SELECT order_id, order_date, order_customer_id,
       CASE WHEN order_status IS NULL OR regexp_matches(order_status, '^\s*$') THEN 'UNKNOWN' ELSE order_status END
         AS order_status,
       (order_status IS NULL OR regexp_matches(order_status, '^\s*$')) AS status_defaulted
FROM shop_orders
