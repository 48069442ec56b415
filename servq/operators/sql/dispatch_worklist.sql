WITH p AS (SELECT max(dt) + 1 AS d, CAST(epoch(CAST(max(dt) + 1 AS TIMESTAMP)) AS BIGINT) - 28800 AS now FROM sales_order),
o AS (SELECT DISTINCT ON (order_id) s.* FROM sales_order s, p WHERE s.dt < p.d ORDER BY order_id, s.dt DESC)
SELECT order_id, shop_id, total_price, pay_time + 259200 AS deadline, pay_time + 259200 < now AS overdue
FROM o, p WHERE order_type = 1000 AND pay_time > 0 AND pay_time < now AND (send_time IS NULL OR send_time <= 0 OR send_time >= now)
  AND NOT EXISTS (SELECT 1 FROM refund r WHERE r.order_id = o.order_id AND r.refund_type = 1 AND r.dt < p.d)
