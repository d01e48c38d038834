-- New orders per month of entry, those completed, and the median hours from entry to completion.
WITH feed AS (
  SELECT DISTINCT change_id, order_id, op, upper(trim(order_status)) AS status, changed_at FROM order_changes
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS k FROM feed
), entry AS (
  SELECT order_id, k, status, changed_at FROM numbered WHERE op = 'INSERT'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY k) = 1
), later AS (
  SELECT e.order_id, min(n.k) FILTER (n.op <> 'UPDATE') AS reset, min(n.k) FILTER (n.op = 'UPDATE' AND n.status = 'COMPLETE') AS done
  FROM entry e JOIN numbered n ON n.order_id = e.order_id AND n.k > e.k
  GROUP BY 1
), orders AS (
  SELECT strftime(e.changed_at, '%Y-%m') AS entry_month, epoch_us(n.changed_at) - epoch_us(e.changed_at) AS taken
  FROM entry e LEFT JOIN later l ON l.order_id = e.order_id AND (l.reset IS NULL OR l.done < l.reset)
       LEFT JOIN numbered n ON n.order_id = l.order_id AND n.k = l.done
  WHERE e.status IS DISTINCT FROM 'COMPLETE'
)
SELECT entry_month, count(*) AS entered_orders, count(taken) AS completed_orders, quantile_disc(taken, 0.5) / 3600000000.0 AS median_hours
FROM orders
GROUP BY 1
