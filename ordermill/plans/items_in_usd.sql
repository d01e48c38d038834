-- Every item subtotal converted from INR to USD at 80.
SELECT order_item_id, order_item_subtotal, order_item_subtotal / 80.0 AS order_item_subtotal_USD
FROM order_items
