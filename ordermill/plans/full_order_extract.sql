-- Every order and item, matched or not.
SELECT o.*, i.*
FROM shop_orders o FULL OUTER JOIN order_items i ON o.order_id = i.order_item_order_id
