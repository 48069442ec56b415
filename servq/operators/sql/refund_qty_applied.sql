WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
ex AS (SELECT refund_id AS rid, count(*) AS exempt_rows FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
rc AS (SELECT r.*, COALESCE(ex.exempt_rows, 0) AS exempt_rows, GREATEST(1, COALESCE(ex.exempt_rows, 0)) AS w FROM refund r LEFT JOIN ex ON r.rid = ex.rid),
c AS (SELECT rc.*, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b FROM rc, p WHERE rc.dt = p.d - 1),
j AS (SELECT c.b, c.w * i.amount AS v FROM c JOIN order_item i ON i.mid = c.mid)
SELECT CAST(sum(v) FILTER (WHERE b IN ('SHIP', 'DESC', 'QUAL')) AS BIGINT) AS qty_all,
       CAST(sum(v) FILTER (WHERE b = 'SHIP') AS BIGINT) AS qty_ship,
       CAST(sum(v) FILTER (WHERE b = 'DESC') AS BIGINT) AS qty_desc,
       CAST(sum(v) FILTER (WHERE b = 'QUAL') AS BIGINT) AS qty_qual,
       CAST(sum(v) FILTER (WHERE b = 'NONE') AS BIGINT) AS qty_none
FROM j
