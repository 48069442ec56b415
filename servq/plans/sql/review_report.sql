WITH p AS (SELECT max(dt) AS s FROM sales_order),
c AS (SELECT * FROM (@review_counts@) x),
dim AS (SELECT DISTINCT g.goods_id, t.catalog1, t.catalog2, t.catalog3, g.goods_on_shelf, g.goods_img FROM goods g LEFT JOIN category_tree t ON g.sort_id = t.goods_catalog),
rv AS (SELECT goods_review.* FROM goods_review, p WHERE dt = p.s AND status = 0),
cat AS (SELECT dim.catalog1, count(*) AS cnt_all, count(*) FILTER (WHERE rv.level >= 4) AS cnt_fav FROM rv LEFT JOIN dim ON rv.goods_id = dim.goods_id GROUP BY dim.catalog1),
grp AS (SELECT major, fast, accord, quality, attitude, avg_dsr FROM (@dsr_by_major@) x
        UNION ALL SELECT major, fast, accord, quality, attitude, avg_dsr FROM (@dsr_site@) y)
SELECT CAST(epoch(CAST(p.s AS TIMESTAMP)) AS BIGINT) - 28800 AS id, p.s AS stat_date,
       c.goods_initiative_comment,
       c.goods_all_comment,
       c.order_all_comment,
       c.goods_favourable_comment,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '女包'), 0) AS leimu_comment_bags,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '女装'), 0) AS leimu_comment_clothes,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '女鞋'), 0) AS leimu_comment_shoes,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '家居'), 0) AS leimu_comment_home,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '美妆'), 0) AS leimu_comment_beauty,
       COALESCE((SELECT cnt_all FROM cat WHERE catalog1 = '配饰'), 0) AS leimu_comment_accessories,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '女包'), 0) AS leimu_haoping_comment_bags,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '女装'), 0) AS leimu_haoping_comment_clothes,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '女鞋'), 0) AS leimu_haoping_comment_shoes,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '家居'), 0) AS leimu_haoping_comment_home,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '美妆'), 0) AS leimu_haoping_comment_beauty,
       COALESCE((SELECT cnt_fav FROM cat WHERE catalog1 = '配饰'), 0) AS leimu_haoping_comment_accessories,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '衣服') THEN (SELECT fast FROM grp WHERE major = '衣服') ELSE 0 END AS dsr_clothes_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '衣服') THEN (SELECT accord FROM grp WHERE major = '衣服') ELSE 0 END AS dsr_clothes_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '衣服') THEN (SELECT quality FROM grp WHERE major = '衣服') ELSE 0 END AS dsr_clothes_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '衣服') THEN (SELECT attitude FROM grp WHERE major = '衣服') ELSE 0 END AS dsr_clothes_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '衣服') THEN (SELECT avg_dsr FROM grp WHERE major = '衣服') ELSE 0 END AS dsr_clothes_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '鞋子') THEN (SELECT fast FROM grp WHERE major = '鞋子') ELSE 0 END AS dsr_shoes_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '鞋子') THEN (SELECT accord FROM grp WHERE major = '鞋子') ELSE 0 END AS dsr_shoes_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '鞋子') THEN (SELECT quality FROM grp WHERE major = '鞋子') ELSE 0 END AS dsr_shoes_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '鞋子') THEN (SELECT attitude FROM grp WHERE major = '鞋子') ELSE 0 END AS dsr_shoes_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '鞋子') THEN (SELECT avg_dsr FROM grp WHERE major = '鞋子') ELSE 0 END AS dsr_shoes_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '包包') THEN (SELECT fast FROM grp WHERE major = '包包') ELSE 0 END AS dsr_bags_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '包包') THEN (SELECT accord FROM grp WHERE major = '包包') ELSE 0 END AS dsr_bags_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '包包') THEN (SELECT quality FROM grp WHERE major = '包包') ELSE 0 END AS dsr_bags_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '包包') THEN (SELECT attitude FROM grp WHERE major = '包包') ELSE 0 END AS dsr_bags_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '包包') THEN (SELECT avg_dsr FROM grp WHERE major = '包包') ELSE 0 END AS dsr_bags_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '配饰') THEN (SELECT fast FROM grp WHERE major = '配饰') ELSE 0 END AS dsr_accessories_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '配饰') THEN (SELECT accord FROM grp WHERE major = '配饰') ELSE 0 END AS dsr_accessories_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '配饰') THEN (SELECT quality FROM grp WHERE major = '配饰') ELSE 0 END AS dsr_accessories_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '配饰') THEN (SELECT attitude FROM grp WHERE major = '配饰') ELSE 0 END AS dsr_accessories_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '配饰') THEN (SELECT avg_dsr FROM grp WHERE major = '配饰') ELSE 0 END AS dsr_accessories_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '美妆') THEN (SELECT fast FROM grp WHERE major = '美妆') ELSE 0 END AS dsr_beauty_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '美妆') THEN (SELECT accord FROM grp WHERE major = '美妆') ELSE 0 END AS dsr_beauty_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '美妆') THEN (SELECT quality FROM grp WHERE major = '美妆') ELSE 0 END AS dsr_beauty_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '美妆') THEN (SELECT attitude FROM grp WHERE major = '美妆') ELSE 0 END AS dsr_beauty_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '美妆') THEN (SELECT avg_dsr FROM grp WHERE major = '美妆') ELSE 0 END AS dsr_beauty_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '家居') THEN (SELECT fast FROM grp WHERE major = '家居') ELSE 0 END AS dsr_home_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '家居') THEN (SELECT accord FROM grp WHERE major = '家居') ELSE 0 END AS dsr_home_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '家居') THEN (SELECT quality FROM grp WHERE major = '家居') ELSE 0 END AS dsr_home_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '家居') THEN (SELECT attitude FROM grp WHERE major = '家居') ELSE 0 END AS dsr_home_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '家居') THEN (SELECT avg_dsr FROM grp WHERE major = '家居') ELSE 0 END AS dsr_home_avg,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '全站') THEN (SELECT fast FROM grp WHERE major = '全站') ELSE 0 END AS dsr_site_fast,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '全站') THEN (SELECT accord FROM grp WHERE major = '全站') ELSE 0 END AS dsr_site_accord,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '全站') THEN (SELECT quality FROM grp WHERE major = '全站') ELSE 0 END AS dsr_site_quality,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '全站') THEN (SELECT attitude FROM grp WHERE major = '全站') ELSE 0 END AS dsr_site_attitude,
       CASE WHEN EXISTS (SELECT 1 FROM grp WHERE major = '全站') THEN (SELECT avg_dsr FROM grp WHERE major = '全站') ELSE 0 END AS dsr_site_avg
FROM p, c
