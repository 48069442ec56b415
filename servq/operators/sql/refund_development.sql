WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_order ORDER BY order_id, dt DESC),
c AS (SELECT *, CAST(date_trunc('week', make_timestamp((pay_time + 28800) * 1000000)) AS DATE) AS cohort FROM o WHERE pay_time > 0),
r AS (SELECT DISTINCT ON (rid) *, CASE WHEN refund_price_deal = 0 THEN refund_price_apply ELSE refund_price_deal END AS settled FROM refund ORDER BY rid, dt DESC),
paid AS (SELECT cohort, finish_time - pay_time AS took, settled FROM r JOIN c USING (order_id) WHERE refund_status = 41 AND finish_time > 0),
w AS (SELECT cohort, count(*) AS orders, COALESCE(sum(total_price), 0) AS sales FROM c GROUP BY cohort),
g AS (SELECT w.*, CAST(a.age AS INT) AS age FROM w, p, generate_series(1, 1000) a(age) WHERE cohort + 7 + 7 * CAST(a.age AS INT) <= d),
s AS (SELECT g.cohort, g.age, any_value(orders) AS orders, any_value(sales) AS sales, count(took) AS refunds, COALESCE(sum(settled), 0) AS refunded
      FROM g LEFT JOIN paid ON paid.cohort = g.cohort AND took < g.age * 604800 GROUP BY g.cohort, g.age)
SELECT cohort, age, orders, CAST(sales AS DECIMAL(28,2)) AS sales, refunds, CAST(refunded AS DECIMAL(28,2)) AS refunded,
       CAST(refunded AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS share FROM s
