WITH latest AS (SELECT DISTINCT ON (rid) * FROM refund ORDER BY rid, dt DESC),
spans AS (SELECT *, CAST(make_timestamp((apply_time + 28800) * 1000000) AS DATE) AS opened_on,
                 CASE WHEN finish_time > 0 THEN CAST(make_timestamp((finish_time + 28800) * 1000000) AS DATE) ELSE dt END AS finished_on FROM latest),
r AS (SELECT opened_on, CASE WHEN refund_status <> 11 THEN greatest(finished_on, opened_on) END AS closed_on, refund_price_apply AS price FROM spans),
days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s))
SELECT s AS stat_date, count(*) FILTER (opened_on = s) AS opened, count(*) FILTER (closed_on = s) AS closed,
       count(*) FILTER (opened_on <= s AND (closed_on IS NULL OR closed_on > s)) AS open_end,
       CAST(COALESCE(sum(price) FILTER (opened_on <= s AND (closed_on IS NULL OR closed_on > s)), 0) AS DECIMAL(28,2)) AS open_money
FROM days LEFT JOIN r ON true GROUP BY s
