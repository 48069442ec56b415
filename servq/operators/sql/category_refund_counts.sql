WITH r AS (SELECT row_number() OVER () AS n, * FROM refund),
k AS (SELECT DISTINCT r.n, t.catalog1 FROM r JOIN order_item i ON i.mid = r.mid JOIN goods g ON g.goods_id = i.goods_id
      JOIN category_tree t ON t.goods_catalog = g.sort_id WHERE t.catalog1 IS NOT NULL)
SELECT r.dt, k.catalog1, count(*) AS refunds, CAST(sum(r.refund_price_apply) AS DECIMAL(28,2)) AS money
FROM r LEFT JOIN k ON k.n = r.n GROUP BY r.dt, k.catalog1
