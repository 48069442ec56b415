WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
dim AS (SELECT DISTINCT g.goods_id, t.catalog1, t.catalog2, t.catalog3, g.goods_on_shelf, g.goods_img FROM goods g LEFT JOIN category_tree t ON g.sort_id = t.goods_catalog),
rv AS (SELECT goods_review.* FROM goods_review, p WHERE dt = p.d - 1 AND status = 0 AND level >= 4),
g AS (SELECT dim.catalog1, count(*) AS cnt FROM rv LEFT JOIN dim ON rv.goods_id = dim.goods_id GROUP BY dim.catalog1)
SELECT catalog1, cnt FROM g ORDER BY catalog1 ASC NULLS LAST LIMIT 20
