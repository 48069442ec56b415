WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
rv AS (SELECT * FROM order_review WHERE status = 0 AND fast != 0),
site AS (SELECT dt, CAST(sum(fast) FILTER (WHERE fast > 0) AS DOUBLE) / count(fast) FILTER (WHERE fast > 0) AS fast, CAST(sum(accord) FILTER (WHERE accord > 0) AS DOUBLE) / count(accord) FILTER (WHERE accord > 0) AS accord, CAST(sum(quality) FILTER (WHERE quality > 0) AS DOUBLE) / count(quality) FILTER (WHERE quality > 0) AS quality, CAST(sum(attitude) FILTER (WHERE attitude > 0) AS DOUBLE) / count(attitude) FILTER (WHERE attitude > 0) AS attitude FROM rv GROUP BY dt),
j AS (SELECT rv.dt, rv.fast, rv.accord, rv.quality, rv.attitude, s.mayjor FROM rv JOIN shop s ON s.shop_id = rv.shop_id),
m AS (SELECT dt, mayjor, CAST(sum(fast) FILTER (WHERE fast > 0) AS DOUBLE) / count(fast) FILTER (WHERE fast > 0) AS fast, CAST(sum(accord) FILTER (WHERE accord > 0) AS DOUBLE) / count(accord) FILTER (WHERE accord > 0) AS accord, CAST(sum(quality) FILTER (WHERE quality > 0) AS DOUBLE) / count(quality) FILTER (WHERE quality > 0) AS quality, CAST(sum(attitude) FILTER (WHERE attitude > 0) AS DOUBLE) / count(attitude) FILTER (WHERE attitude > 0) AS attitude FROM j GROUP BY dt, mayjor)
SELECT days.s AS stat_date, TRUE AS is_site, CAST(NULL AS BIGINT) AS mayjor, '全站' AS major, fast, accord, quality, attitude, CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4 ELSE (fast + quality + attitude) / 3 END AS avg_dsr
FROM days LEFT JOIN site ON site.dt = days.s
UNION ALL
SELECT m.dt AS stat_date, FALSE AS is_site, mayjor, CASE mayjor WHEN 0 THEN '未设定' WHEN 1 THEN '衣服' WHEN 2 THEN '鞋子' WHEN 3 THEN '包包' WHEN 4 THEN '配饰' WHEN 5 THEN '家居' WHEN 6 THEN '美妆' WHEN 7 THEN '综合' ELSE '未知' END AS major, fast, accord, quality, attitude, CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4 ELSE (fast + quality + attitude) / 3 END AS avg_dsr
FROM m JOIN days ON days.s = m.dt
