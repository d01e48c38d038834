-- Input rows, joined rows and joined rows whose recoded status is or contains Waiting.
WITH j AS (
  SELECT CASE WHEN o.order_status = 'PROCESSING' THEN 'Waiting' ELSE o.order_status END AS s
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_item_order_id
)
SELECT (SELECT count(*) FROM order_items) AS items_rows,
       (SELECT count(*) FROM shop_orders) AS orders_rows,
       (SELECT count(*) FROM j) AS joined_rows,
       (SELECT count(*) FROM j WHERE s = 'Waiting') AS waiting_equal_rows,
       (SELECT count(*) FROM j WHERE strpos(s, 'Waiting') > 0) AS waiting_match_rows
