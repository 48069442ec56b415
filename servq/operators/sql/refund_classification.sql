WITH ex AS (SELECT refund_id AS rid, count(*) AS exempt_rows FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
rc AS (SELECT r.*, COALESCE(ex.exempt_rows, 0) AS exempt_rows, GREATEST(1, COALESCE(ex.exempt_rows, 0)) AS w FROM refund r LEFT JOIN ex ON r.rid = ex.rid)
SELECT rid, dt, select_reason_id, CAST(exempt_rows AS BIGINT) AS exempt_rows,
       CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND (select_reason_id % 100) IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS bucket_daily,
       CASE WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (1, 3, 22, 24, 42, 46) THEN 'SHIP' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (47) THEN 'DESC' WHEN exempt_rows = 0 AND select_reason_id < 200 AND select_reason_id IN (25, 43, 48, 49) THEN 'QUAL' WHEN select_reason_id >= 200 OR (select_reason_id % 100) NOT IN (1, 3, 22, 24, 42, 46, 47, 25, 43, 48, 49) OR exempt_rows > 0 THEN 'NONE' END AS bucket_90day
FROM rc
