WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
rv AS (SELECT order_review.* FROM order_review, p WHERE dt = p.d - 1 AND status = 0 AND fast != 0),
j AS (SELECT rv.fast, rv.accord, rv.quality, rv.attitude, s.mayjor FROM rv JOIN shop s ON s.shop_id = rv.shop_id),
m AS (SELECT mayjor, CAST(sum(fast) FILTER (WHERE fast > 0) AS DOUBLE) / count(fast) FILTER (WHERE fast > 0) AS fast, CAST(sum(accord) FILTER (WHERE accord > 0) AS DOUBLE) / count(accord) FILTER (WHERE accord > 0) AS accord, CAST(sum(quality) FILTER (WHERE quality > 0) AS DOUBLE) / count(quality) FILTER (WHERE quality > 0) AS quality, CAST(sum(attitude) FILTER (WHERE attitude > 0) AS DOUBLE) / count(attitude) FILTER (WHERE attitude > 0) AS attitude FROM j GROUP BY mayjor)
SELECT mayjor, CASE mayjor WHEN 0 THEN '未设定' WHEN 1 THEN '衣服' WHEN 2 THEN '鞋子' WHEN 3 THEN '包包' WHEN 4 THEN '配饰' WHEN 5 THEN '家居' WHEN 6 THEN '美妆' WHEN 7 THEN '综合' ELSE '未知' END AS major, fast, accord, quality, attitude, CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4 ELSE (fast + quality + attitude) / 3 END AS avg_dsr FROM m
