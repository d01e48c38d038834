-- Changes preceded (by change id) by a change made later, with the lateness in microseconds.
WITH c AS (SELECT DISTINCT change_id, order_id, changed_at FROM order_changes),
m AS (
  SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM c
)
SELECT change_id, order_id, changed_at, epoch_us(latest_before) - epoch_us(changed_at) AS lateness_us
FROM m WHERE latest_before > changed_at
