-- Status transitions between consecutive INSERT/UPDATE changes of an order.
WITH c AS (
  SELECT DISTINCT change_id, order_id, changed_at,
         nullif(upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')), '') AS status
  FROM order_changes WHERE op IN ('INSERT', 'UPDATE')
), s AS (
  SELECT status, lag(status) OVER w AS prev_status, lag(change_id) OVER w AS prev_id
  FROM c WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions
FROM s WHERE prev_id IS NOT NULL
GROUP BY 1, 2
