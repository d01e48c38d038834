-- Changes and late changes per day and operation.
WITH feed AS (
  SELECT DISTINCT change_id, op, changed_at FROM order_changes
), seen AS (
  SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM feed
)
SELECT CAST(changed_at AS DATE) AS change_day, op, count(*) AS changes, count(*) FILTER (latest > changed_at) AS late_changes,
       CAST(count(*) FILTER (latest > changed_at) AS DOUBLE) / count(*) AS late_share
FROM seen
GROUP BY 1, 2
