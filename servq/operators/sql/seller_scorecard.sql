WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
b AS (SELECT d, CAST(epoch(CAST(d - 90 AS TIMESTAMP)) AS BIGINT) - 28800 AS lo, CAST(epoch(CAST(d AS TIMESTAMP)) AS BIGINT) - 28800 AS hi FROM p),
paid AS (SELECT o.*, order_type = 1000 AND pay_time < hi - 3 * 86400 AS due, send_time - pay_time AS took
         FROM sales_order o, b WHERE dt BETWEEN d - 100 AND d - 1 AND pay_time >= lo AND pay_time < hi),
c AS (SELECT shop_id, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (due) AS due_orders,
             count(DISTINCT order_id) FILTER (due AND took > 0 AND took <= 259200) AS intime_orders FROM paid GROUP BY shop_id),
m AS (SELECT shop_id, count(*) AS reviews, avg(fast) FILTER (fast > 0) AS f, avg(accord) FILTER (accord > 0) AS a,
             avg(quality) FILTER (quality > 0) AS q, avg(attitude) FILTER (attitude > 0) AS t
      FROM order_review, p WHERE dt BETWEEN d - 90 AND d - 1 AND status = 0 AND fast <> 0 GROUP BY shop_id)
SELECT c.*, intime_orders / NULLIF(due_orders, 0) AS intime_rate, rate_reason AS refund_rate, COALESCE(reviews, 0) AS reviews,
       CASE WHEN a > 0 THEN (f + a + q + t) / 4 ELSE (f + q + t) / 3 END AS avg_dsr
FROM c LEFT JOIN (@shop_refund_rate_90day@) r USING (shop_id) LEFT JOIN m USING (shop_id)
