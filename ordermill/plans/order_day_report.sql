-- Joined rows, orders and unit prices per calendar day.
SELECT CAST(o.order_date AS DATE) AS order_day, count(*) AS joined_rows, count(DISTINCT o.order_id) AS daily_orders_count,
       CAST(sum(CAST(i.order_item_product_price AS DECIMAL(18,2))) AS DOUBLE) AS daily_orders_revenue
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
GROUP BY 1
