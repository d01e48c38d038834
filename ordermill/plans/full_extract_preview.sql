-- The first 22 rows of the full order-item join by order id, then item id, nulls last.
SELECT o.*, i.*
FROM shop_orders o FULL OUTER JOIN order_items i ON o.order_id = i.order_item_order_id
ORDER BY o.order_id NULLS LAST, i.order_item_id NULLS LAST
LIMIT 22
