WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
ex AS (SELECT refund_id AS rid, count(*) AS exempt_rows FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
rc AS (SELECT r.*, COALESCE(ex.exempt_rows, 0) AS exempt_rows, GREATEST(1, COALESCE(ex.exempt_rows, 0)) AS w FROM refund r LEFT JOIN ex ON r.rid = ex.rid),
paid AS (SELECT o.* FROM sales_order o, p WHERE o.dt BETWEEN p.d - 100 AND p.d - 1 AND o.pay_time >= (CAST(epoch(CAST(p.d - 90 AS TIMESTAMP)) AS BIGINT) - 28800) AND o.pay_time < (CAST(epoch(CAST(p.d AS TIMESTAMP)) AS BIGINT) - 28800)),
c AS (SELECT rc.*, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b FROM rc, p WHERE rc.dt BETWEEN p.d - 90 AND p.d - 1 AND rc.refund_status = 41),
j AS (SELECT c.b, c.w * (CASE WHEN c.refund_price_deal = 0 THEN c.refund_price_apply ELSE c.refund_price_deal END) AS v FROM c JOIN paid o ON o.order_id = c.order_id)
SELECT CAST(sum(v) FILTER (WHERE b IN ('SHIP', 'DESC', 'QUAL')) AS DECIMAL(28,2)) AS money_all,
       CAST(sum(v) FILTER (WHERE b = 'SHIP') AS DECIMAL(28,2)) AS money_ship,
       CAST(sum(v) FILTER (WHERE b = 'DESC') AS DECIMAL(28,2)) AS money_desc,
       CAST(sum(v) FILTER (WHERE b = 'QUAL') AS DECIMAL(28,2)) AS money_qual,
       CAST(sum(v) FILTER (WHERE b = 'NONE') AS DECIMAL(28,2)) AS money_none
FROM j
