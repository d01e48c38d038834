-- One row per distinct order item row.
SELECT DISTINCT * FROM order_items
