WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
dim AS (SELECT DISTINCT g.goods_id, t.catalog1, t.catalog2, t.catalog3, g.goods_on_shelf, g.goods_img FROM goods g LEFT JOIN category_tree t ON g.sort_id = t.goods_catalog),
rv AS (SELECT goods_review.* FROM goods_review JOIN days ON goods_review.dt = days.s WHERE status = 0),
ja AS (SELECT rv.dt, dim.catalog1, count(*) AS cnt FROM rv LEFT JOIN dim ON rv.goods_id = dim.goods_id GROUP BY rv.dt, dim.catalog1),
jf AS (SELECT rv.dt, dim.catalog1, count(*) AS cnt FROM rv LEFT JOIN dim ON rv.goods_id = dim.goods_id WHERE rv.level >= 4 GROUP BY rv.dt, dim.catalog1),
ca AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY catalog1 ASC NULLS LAST) AS rn FROM ja) WHERE rn <= 20),
cf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY catalog1 ASC NULLS LAST) AS rn FROM jf) WHERE rn <= 20)
SELECT COALESCE(ca.dt, cf.dt) AS stat_date, CASE WHEN ca.dt IS NOT NULL THEN ca.catalog1 ELSE cf.catalog1 END AS catalog1,
       COALESCE(ca.cnt, 0) AS cnt_all, COALESCE(cf.cnt, 0) AS cnt_favourable
FROM ca FULL JOIN cf ON ca.dt = cf.dt AND ca.catalog1 IS NOT DISTINCT FROM cf.catalog1
