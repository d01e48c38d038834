-- Joined, recoded order lines with a null in any column.
WITH j AS (
  SELECT o.*, i.*,
         CASE WHEN o.order_status = 'PROCESSING' THEN 'Waiting' ELSE o.order_status END AS order_status_updated
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
)
SELECT * FROM j
WHERE order_id IS NULL OR order_date IS NULL OR order_customer_id IS NULL OR order_status IS NULL
   OR order_item_id IS NULL OR order_item_order_id IS NULL OR order_item_product_id IS NULL
   OR order_item_quantity IS NULL OR order_item_subtotal IS NULL OR order_item_product_price IS NULL
   OR order_status_updated IS NULL
