WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
ex AS (SELECT refund_id AS rid, count(*) AS exempt_rows FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
rc AS (SELECT r.*, COALESCE(ex.exempt_rows, 0) AS exempt_rows, GREATEST(1, COALESCE(ex.exempt_rows, 0)) AS w FROM refund r LEFT JOIN ex ON r.rid = ex.rid),
aq AS (SELECT rc.dt AS s, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b, rc.w * i.amount AS v FROM rc JOIN order_item i ON i.mid = rc.mid),
am AS (SELECT rc.dt AS s, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b, rc.w * rc.refund_price_apply AS v FROM rc),
fr AS (SELECT rc.*, (DATE '1970-01-01' + CAST(floor((rc.finish_time + 28800) / 86400) AS INTEGER)) AS s, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b FROM rc WHERE rc.refund_status = 41 AND rc.finish_time IS NOT NULL),
fq AS (SELECT fr.s, fr.b, fr.w * i.amount AS v FROM fr JOIN order_item i ON i.mid = fr.mid),
fm AS (SELECT fr.s, fr.b, fr.w * (CASE WHEN fr.refund_price_deal = 0 THEN fr.refund_price_apply ELSE fr.refund_price_deal END) AS v FROM fr),
paid AS (SELECT days.s, o.* FROM sales_order o JOIN days ON o.dt BETWEEN days.s - 99 AND days.s
         AND o.pay_time >= (CAST(epoch(CAST(days.s - 89 AS TIMESTAMP)) AS BIGINT) - 28800) AND o.pay_time < (CAST(epoch(CAST(days.s + 1 AS TIMESTAMP)) AS BIGINT) - 28800)),
r9 AS (SELECT days.s, rc.*, CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS b FROM rc JOIN days ON rc.dt BETWEEN days.s - 89 AND days.s WHERE rc.refund_status = 41),
nq AS (SELECT r9.s, r9.b, r9.w * i.amount AS v FROM r9 JOIN paid o ON o.s = r9.s AND o.order_id = r9.order_id
       JOIN order_item i ON i.mid = r9.mid AND i.dt BETWEEN r9.s - 99 AND r9.s),
nm AS (SELECT r9.s, r9.b, r9.w * (CASE WHEN r9.refund_price_deal = 0 THEN r9.refund_price_apply ELSE r9.refund_price_deal END) AS v FROM r9 JOIN paid o ON o.s = r9.s AND o.order_id = r9.order_id),
pq AS (SELECT o.s, 'PAID' AS b, i.amount AS v FROM paid o JOIN order_item i ON i.order_id = o.order_id AND i.dt BETWEEN o.s - 99 AND o.s),
pm AS (SELECT o.s, 'PAID' AS b, o.total_price AS v FROM paid o)
SELECT days.s AS stat_date, 'applied' AS basis, 'ALL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM aq q WHERE q.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM am m WHERE m.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'applied' AS basis, 'SHIP' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM aq q WHERE q.s = days.s AND b = 'SHIP') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM am m WHERE m.s = days.s AND b = 'SHIP') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'applied' AS basis, 'DESC' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM aq q WHERE q.s = days.s AND b = 'DESC') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM am m WHERE m.s = days.s AND b = 'DESC') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'applied' AS basis, 'QUAL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM aq q WHERE q.s = days.s AND b = 'QUAL') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM am m WHERE m.s = days.s AND b = 'QUAL') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'applied' AS basis, 'NONE' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM aq q WHERE q.s = days.s AND b = 'NONE') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM am m WHERE m.s = days.s AND b = 'NONE') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'finished' AS basis, 'ALL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM fq q WHERE q.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM fm m WHERE m.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'finished' AS basis, 'SHIP' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM fq q WHERE q.s = days.s AND b = 'SHIP') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM fm m WHERE m.s = days.s AND b = 'SHIP') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'finished' AS basis, 'DESC' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM fq q WHERE q.s = days.s AND b = 'DESC') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM fm m WHERE m.s = days.s AND b = 'DESC') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'finished' AS basis, 'QUAL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM fq q WHERE q.s = days.s AND b = 'QUAL') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM fm m WHERE m.s = days.s AND b = 'QUAL') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, 'finished' AS basis, 'NONE' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM fq q WHERE q.s = days.s AND b = 'NONE') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM fm m WHERE m.s = days.s AND b = 'NONE') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'ALL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM nq q WHERE q.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM nm m WHERE m.s = days.s AND b IN ('SHIP', 'DESC', 'QUAL')) AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'SHIP' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM nq q WHERE q.s = days.s AND b = 'SHIP') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM nm m WHERE m.s = days.s AND b = 'SHIP') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'DESC' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM nq q WHERE q.s = days.s AND b = 'DESC') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM nm m WHERE m.s = days.s AND b = 'DESC') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'QUAL' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM nq q WHERE q.s = days.s AND b = 'QUAL') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM nm m WHERE m.s = days.s AND b = 'QUAL') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'NONE' AS bucket, (SELECT CAST(sum(v) AS BIGINT) FROM nq q WHERE q.s = days.s AND b = 'NONE') AS qty, (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM nm m WHERE m.s = days.s AND b = 'NONE') AS money FROM days
UNION ALL
SELECT days.s AS stat_date, '90d' AS basis, 'PAID' AS bucket,
       (SELECT CAST(sum(v) AS BIGINT) FROM pq q WHERE q.s = days.s) AS qty,
       (SELECT CAST(sum(v) AS DECIMAL(28,2)) FROM pm m WHERE m.s = days.s) AS money FROM days
