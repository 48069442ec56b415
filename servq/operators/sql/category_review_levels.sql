WITH dim AS (@goods_category_dim@),
rv AS (SELECT r.dt, r.level, d.catalog1, d.catalog2, d.catalog3 FROM goods_review r LEFT JOIN dim d ON r.goods_id = d.goods_id WHERE r.status = 0)
SELECT dt, 0 AS depth, NULL AS catalog1, NULL AS catalog2, NULL AS catalog3, count(*) AS cnt_all, count(*) FILTER (level >= 4) AS cnt_favourable FROM rv GROUP BY dt
UNION ALL SELECT dt, 1, catalog1, NULL, NULL, count(*), count(*) FILTER (level >= 4) FROM rv GROUP BY dt, catalog1
UNION ALL SELECT dt, 2, catalog1, catalog2, NULL, count(*), count(*) FILTER (level >= 4) FROM rv GROUP BY dt, catalog1, catalog2
UNION ALL SELECT dt, 3, catalog1, catalog2, catalog3, count(*), count(*) FILTER (level >= 4) FROM rv GROUP BY dt, catalog1, catalog2, catalog3
