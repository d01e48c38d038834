-- Items whose order exists.
SELECT i.* FROM order_items i
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
