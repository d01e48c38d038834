-- Distinct item lines whose subtotal is off quantity x price (to the paisa) by more than 0.005.
WITH lines AS (
  SELECT DISTINCT * FROM order_items
  WHERE order_item_quantity IS NOT NULL AND order_item_subtotal IS NOT NULL AND order_item_product_price IS NOT NULL
), checked AS (
  SELECT order_item_id, order_item_quantity, order_item_product_price, order_item_subtotal,
         CAST(round(CAST(order_item_quantity AS DECIMAL(10,0)) * CAST(order_item_product_price AS DECIMAL(20,6)), 2)
              AS DOUBLE) AS expected_subtotal
  FROM lines
)
SELECT *, order_item_subtotal - expected_subtotal AS difference
FROM checked
WHERE abs(order_item_subtotal - expected_subtotal) > 0.005
