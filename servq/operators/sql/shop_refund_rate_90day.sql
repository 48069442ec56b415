WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
ex AS (SELECT refund_id AS rid, count(*) AS exempt_rows FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
rc AS (SELECT r.*, COALESCE(ex.exempt_rows, 0) AS exempt_rows, GREATEST(1, COALESCE(ex.exempt_rows, 0)) AS w FROM refund r LEFT JOIN ex ON r.rid = ex.rid),
paid AS (SELECT o.* FROM sales_order o, p WHERE o.dt BETWEEN p.d - 100 AND p.d - 1 AND o.pay_time >= (CAST(epoch(CAST(p.d - 90 AS TIMESTAMP)) AS BIGINT) - 28800) AND o.pay_time < (CAST(epoch(CAST(p.d AS TIMESTAMP)) AS BIGINT) - 28800)),
c AS (SELECT rc.*, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b FROM rc, p WHERE rc.dt BETWEEN p.d - 90 AND p.d - 1 AND rc.refund_status = 41),
sold AS (SELECT o.shop_id, sum(i.amount) AS v FROM paid o JOIN order_item i ON i.order_id = o.order_id, p
         WHERE i.dt BETWEEN p.d - 100 AND p.d - 1 GROUP BY o.shop_id),
back AS (SELECT o.shop_id, sum(c.w * i.amount) FILTER (WHERE b IN ('SHIP', 'DESC', 'QUAL')) AS reason,
                sum(c.w * i.amount) FILTER (WHERE b = 'NONE') AS none
         FROM c JOIN paid o ON o.order_id = c.order_id JOIN order_item i ON i.mid = c.mid, p
         WHERE i.dt BETWEEN p.d - 100 AND p.d - 1 GROUP BY o.shop_id),
q AS (SELECT s.shop_id, CAST(COALESCE(sold.v, 0) AS BIGINT) AS qty_sold, CAST(COALESCE(reason, 0) AS BIGINT) AS qty_reason,
             CAST(COALESCE(none, 0) AS BIGINT) AS qty_none
      FROM (SELECT DISTINCT shop_id FROM paid) s LEFT JOIN sold USING (shop_id) LEFT JOIN back USING (shop_id))
SELECT *, qty_reason / NULLIF(qty_sold, 0) AS rate_reason, qty_none / NULLIF(qty_sold, 0) AS rate_none FROM q
