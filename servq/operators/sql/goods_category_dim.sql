WITH dim AS (SELECT DISTINCT g.goods_id, t.catalog1, t.catalog2, t.catalog3, g.goods_on_shelf, g.goods_img FROM goods g LEFT JOIN category_tree t ON g.sort_id = t.goods_catalog)
SELECT * FROM dim
