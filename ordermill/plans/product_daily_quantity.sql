-- Units and lines per product and calendar day.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
)
SELECT l.order_item_product_id, CAST(o.order_date AS DATE) AS order_day,
       CAST(sum(l.order_item_quantity) AS BIGINT) AS units, count(*) AS lines
FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
GROUP BY 1, 2
