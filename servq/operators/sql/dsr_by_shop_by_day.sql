WITH b AS (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order),
rv AS (SELECT order_review.* FROM order_review, b WHERE dt BETWEEN b.lo AND b.hi AND status = 0 AND fast != 0),
m AS (SELECT dt AS stat_date, shop_id, count(*) AS rated_reviews,
       CASE WHEN count(fast) FILTER (WHERE fast > 0) > 0 THEN CAST(sum(fast) FILTER (WHERE fast > 0) AS DOUBLE) / count(fast) FILTER (WHERE fast > 0) END AS fast,
       CASE WHEN count(accord) FILTER (WHERE accord > 0) > 0 THEN CAST(sum(accord) FILTER (WHERE accord > 0) AS DOUBLE) / count(accord) FILTER (WHERE accord > 0) END AS accord,
       CASE WHEN count(quality) FILTER (WHERE quality > 0) > 0 THEN CAST(sum(quality) FILTER (WHERE quality > 0) AS DOUBLE) / count(quality) FILTER (WHERE quality > 0) END AS quality,
       CASE WHEN count(attitude) FILTER (WHERE attitude > 0) > 0 THEN CAST(sum(attitude) FILTER (WHERE attitude > 0) AS DOUBLE) / count(attitude) FILTER (WHERE attitude > 0) END AS attitude
FROM rv GROUP BY dt, shop_id)
SELECT stat_date, shop_id, rated_reviews, fast, accord, quality, attitude,
       CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4 ELSE (fast + quality + attitude) / 3 END AS avg_dsr
FROM m
