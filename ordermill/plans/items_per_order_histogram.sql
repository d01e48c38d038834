-- Orders by their number of distinct item lines.
WITH per_order AS (
  SELECT o.order_id, count(DISTINCT i.order_item_id) AS lines
  FROM shop_orders o LEFT JOIN order_items i ON o.order_id = i.order_item_order_id
  GROUP BY o.order_id
)
SELECT lines, count(*) AS orders FROM per_order GROUP BY lines
