-- One row per item line.
SELECT DISTINCT * FROM order_items
