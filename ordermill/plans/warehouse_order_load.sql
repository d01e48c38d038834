-- Joined lines with a subtotal: recoded status and the USD subtotal beside the INR one.
SELECT o.order_id, o.order_date, o.order_customer_id,
       i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_quantity,
       i.order_item_subtotal, i.order_item_product_price,
       CASE WHEN o.order_status = 'PROCESSING' THEN 'Waiting' ELSE o.order_status END AS order_status_updated,
       i.order_item_subtotal / 80.0 AS order_item_subtotal_USD
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
WHERE i.order_item_subtotal IS NOT NULL
