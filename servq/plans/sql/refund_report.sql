WITH p AS (SELECT max(dt) AS s FROM sales_order),
g AS (SELECT x.* FROM (@refund_grid_by_day@) x, p WHERE x.stat_date = p.s)
SELECT CAST(epoch(CAST(p.s AS TIMESTAMP)) AS BIGINT) - 28800 AS id, p.s AS stat_date,
       (SELECT qty FROM g WHERE basis = 'applied' AND bucket = 'ALL') AS mount_youliyou,
       (SELECT qty FROM g WHERE basis = 'applied' AND bucket = 'NONE') AS mount_wuliyou,
       (SELECT qty FROM g WHERE basis = 'finished' AND bucket = 'ALL') AS mount_youliyou_success,
       (SELECT qty FROM g WHERE basis = 'finished' AND bucket = 'NONE') AS mount_wuliyou_success,
       (SELECT money FROM g WHERE basis = 'applied' AND bucket = 'ALL') AS money_youliyou,
       (SELECT money FROM g WHERE basis = 'applied' AND bucket = 'NONE') AS money_wuliyou,
       (SELECT money FROM g WHERE basis = 'finished' AND bucket = 'ALL') AS money_youliyou_success,
       (SELECT money FROM g WHERE basis = 'finished' AND bucket = 'NONE') AS money_wuliyou_success,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'ALL') AS mount_youliyou_success_90day,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'NONE') AS mount_wuliyou_success_90day,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'PAID') AS mount_all_order_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'ALL') AS money_youliyou_success_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'NONE') AS money_wuliyou_success_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'PAID') AS money_all_order_90day,
       (SELECT qty FROM g WHERE basis = 'applied' AND bucket = 'SHIP') AS mount_youliyou_fahuo,
       (SELECT qty FROM g WHERE basis = 'applied' AND bucket = 'DESC') AS mount_youliyou_miaoshu,
       (SELECT qty FROM g WHERE basis = 'applied' AND bucket = 'QUAL') AS mount_youliyou_zhiliang,
       (SELECT qty FROM g WHERE basis = 'finished' AND bucket = 'SHIP') AS mount_youliyou_fahuo_success,
       (SELECT qty FROM g WHERE basis = 'finished' AND bucket = 'DESC') AS mount_youliyou_miaoshu_success,
       (SELECT qty FROM g WHERE basis = 'finished' AND bucket = 'QUAL') AS mount_youliyou_zhiliang_success,
       (SELECT money FROM g WHERE basis = 'applied' AND bucket = 'SHIP') AS money_youliyou_fahuo,
       (SELECT money FROM g WHERE basis = 'applied' AND bucket = 'DESC') AS money_youliyou_miaoshu,
       (SELECT money FROM g WHERE basis = 'applied' AND bucket = 'QUAL') AS money_youliyou_zhiliang,
       (SELECT money FROM g WHERE basis = 'finished' AND bucket = 'SHIP') AS money_youliyou_fahuo_success,
       (SELECT money FROM g WHERE basis = 'finished' AND bucket = 'DESC') AS money_youliyou_miaoshu_success,
       (SELECT money FROM g WHERE basis = 'finished' AND bucket = 'QUAL') AS money_youliyou_zhiliang_success,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'SHIP') AS mount_youliyou_fahuo_success_90day,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'DESC') AS mount_youliyou_miaoshu_success_90day,
       (SELECT qty FROM g WHERE basis = '90d' AND bucket = 'QUAL') AS mount_youliyou_zhiliang_success_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'SHIP') AS money_youliyou_fahuo_success_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'DESC') AS money_youliyou_miaoshu_success_90day,
       (SELECT money FROM g WHERE basis = '90d' AND bucket = 'QUAL') AS money_youliyou_zhiliang_success_90day
FROM p
