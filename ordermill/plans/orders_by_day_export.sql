-- Enriched order lines with their order day.
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_id, i.order_item_order_id, i.order_item_product_id, i.order_item_quantity,
       i.order_item_subtotal / 80.0 AS order_item_subtotal, i.order_item_product_price,
       CASE WHEN o.order_status = 'PROCESSING' THEN 'Waiting' ELSE o.order_status END AS order_status_updated,
       CAST(floor(epoch_us(o.order_date) / 1000000.0) AS BIGINT) AS order_date_epoch,
       CAST(o.order_date AS DATE) AS order_day
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
