-- Monthly line revenue by normalised order status.
WITH lines AS (
  SELECT DISTINCT i.* FROM order_items i
), j AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month,
         nullif(upper(regexp_replace(o.order_status, '^\s+|\s+$', '', 'g')), '') AS status,
         CAST(l.order_item_subtotal AS DECIMAL(12,2)) AS amount
  FROM shop_orders o JOIN lines l ON o.order_id = l.order_item_order_id
)
SELECT month,
  sum(amount) FILTER (WHERE status = 'COMPLETE') AS complete,
  sum(amount) FILTER (WHERE status = 'PENDING_PAYMENT') AS pending_payment,
  sum(amount) FILTER (WHERE status = 'PROCESSING') AS processing,
  sum(amount) FILTER (WHERE status = 'PENDING') AS pending,
  sum(amount) FILTER (WHERE status = 'CLOSED') AS closed,
  sum(amount) FILTER (WHERE status = 'ON_HOLD') AS on_hold,
  sum(amount) FILTER (WHERE status = 'SUSPECTED_FRAUD') AS suspected_fraud,
  sum(amount) FILTER (WHERE status = 'CANCELED') AS canceled,
  sum(amount) FILTER (WHERE status = 'PAYMENT_REVIEW') AS payment_review,
  sum(amount) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETE', 'PENDING_PAYMENT', 'PROCESSING',
      'PENDING', 'CLOSED', 'ON_HOLD', 'SUSPECTED_FRAUD', 'CANCELED', 'PAYMENT_REVIEW')) AS other
FROM j
GROUP BY month
