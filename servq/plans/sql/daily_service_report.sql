WITH p AS (SELECT max(dt) AS s FROM sales_order),
r AS (SELECT CAST(COLUMNS(* EXCLUDE (stat_date, id)) AS DOUBLE) FROM (@review_report@) x),
f AS (SELECT CAST(COLUMNS(* EXCLUDE (stat_date, id)) AS DOUBLE) FROM (@refund_report@) x),
d AS (SELECT CAST(COLUMNS(* EXCLUDE (stat_date, id)) AS DOUBLE) FROM (@delivery_report@) x),
k AS (SELECT 'review' AS report, field, p.s AS stat_date, value FROM (r UNPIVOT INCLUDE NULLS (value FOR field IN (*))) v, p
UNION ALL SELECT 'refund', field, p.s, value FROM (f UNPIVOT INCLUDE NULLS (value FOR field IN (*))) v, p
UNION ALL SELECT 'delivery', field, p.s - 3, value FROM (d UNPIVOT INCLUDE NULLS (value FOR field IN (*))) v, p)
SELECT report, field, stat_date, CAST(epoch(CAST(stat_date AS TIMESTAMP)) AS BIGINT) - 28800 AS id, value FROM k
