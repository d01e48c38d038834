-- Each order's last change at or before 2023-01-01.
SELECT order_id, change_id, op, order_status, changed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM order_changes WHERE changed_at <= TIMESTAMP '2023-01-01 00:00:00')
)
WHERE rn = 1
