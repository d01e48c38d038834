-- The twenty products with the most line revenue and their share of all of it.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), per_product AS (
  SELECT l.order_item_product_id,
         CAST(coalesce(sum(CAST(l.order_item_subtotal AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS revenue
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
  GROUP BY 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, order_item_product_id) AS rank, order_item_product_id, revenue,
         CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
  FROM per_product
)
SELECT CAST(rank AS INTEGER) AS rank, order_item_product_id, revenue, share FROM ranked WHERE rank <= 20
