WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
w AS (SELECT refund_id AS rid, count(*) AS waivers FROM refund_exemption WHERE type = 1 AND is_valid = 1 GROUP BY refund_id),
paid AS (SELECT o.* FROM sales_order o, p WHERE o.dt BETWEEN p.d - 100 AND p.d - 1 AND pay_time >= CAST(epoch(CAST(p.d - 90 AS TIMESTAMP)) AS BIGINT) - 28800
         AND pay_time < CAST(epoch(CAST(p.d AS TIMESTAMP)) AS BIGINT) - 28800),
items AS (SELECT i.* FROM order_item i, p WHERE i.dt BETWEEN p.d - 100 AND p.d - 1 AND goods_id IS NOT NULL),
sold AS (SELECT goods_id, COALESCE(sum(amount), 0) AS qty_sold FROM paid JOIN items USING (order_id) GROUP BY goods_id),
f AS (SELECT goods_id, sum(i.amount) AS qty_fault FROM refund r JOIN paid USING (order_id) JOIN items i ON i.mid = r.mid, p
      WHERE r.dt BETWEEN p.d - 90 AND p.d - 1 AND refund_status = 41 AND select_reason_id IN (47, 25, 43, 48, 49)
        AND rid NOT IN (SELECT rid FROM w WHERE rid IS NOT NULL) GROUP BY goods_id),
v AS (SELECT goods_id, count(*) AS reviews, count(*) FILTER (level >= 4) AS favourable FROM goods_review, p
      WHERE dt BETWEEN p.d - 90 AND p.d - 1 AND status = 0 AND level <> 0 GROUP BY goods_id)
SELECT goods_id, goods_id IN (SELECT goods_id FROM goods WHERE goods_on_shelf = 1 AND goods_id IS NOT NULL) AS on_shelf, CAST(qty_sold AS BIGINT) AS qty_sold,
       CAST(COALESCE(qty_fault, 0) AS BIGINT) AS qty_fault, COALESCE(qty_fault, 0) / NULLIF(qty_sold, 0) AS fault_rate,
       COALESCE(reviews, 0) AS reviews, COALESCE(favourable, 0) AS favourable
FROM sold LEFT JOIN f USING (goods_id) LEFT JOIN v USING (goods_id)
