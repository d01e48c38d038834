-- Joined order-item rows per raw order date.
SELECT o.order_date, count(*) AS count
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
GROUP BY o.order_date
