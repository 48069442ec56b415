SELECT CAST(epoch(CAST(g.stat_date AS TIMESTAMP)) AS BIGINT) - 28800 AS id, g.stat_date,
       max(qty) FILTER (WHERE basis = 'applied' AND bucket = 'ALL') AS mount_youliyou,
       max(qty) FILTER (WHERE basis = 'applied' AND bucket = 'NONE') AS mount_wuliyou,
       max(qty) FILTER (WHERE basis = 'finished' AND bucket = 'ALL') AS mount_youliyou_success,
       max(qty) FILTER (WHERE basis = 'finished' AND bucket = 'NONE') AS mount_wuliyou_success,
       max(money) FILTER (WHERE basis = 'applied' AND bucket = 'ALL') AS money_youliyou,
       max(money) FILTER (WHERE basis = 'applied' AND bucket = 'NONE') AS money_wuliyou,
       max(money) FILTER (WHERE basis = 'finished' AND bucket = 'ALL') AS money_youliyou_success,
       max(money) FILTER (WHERE basis = 'finished' AND bucket = 'NONE') AS money_wuliyou_success,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'ALL') AS mount_youliyou_success_90day,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'NONE') AS mount_wuliyou_success_90day,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'PAID') AS mount_all_order_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'ALL') AS money_youliyou_success_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'NONE') AS money_wuliyou_success_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'PAID') AS money_all_order_90day,
       max(qty) FILTER (WHERE basis = 'applied' AND bucket = 'SHIP') AS mount_youliyou_fahuo,
       max(qty) FILTER (WHERE basis = 'applied' AND bucket = 'DESC') AS mount_youliyou_miaoshu,
       max(qty) FILTER (WHERE basis = 'applied' AND bucket = 'QUAL') AS mount_youliyou_zhiliang,
       max(qty) FILTER (WHERE basis = 'finished' AND bucket = 'SHIP') AS mount_youliyou_fahuo_success,
       max(qty) FILTER (WHERE basis = 'finished' AND bucket = 'DESC') AS mount_youliyou_miaoshu_success,
       max(qty) FILTER (WHERE basis = 'finished' AND bucket = 'QUAL') AS mount_youliyou_zhiliang_success,
       max(money) FILTER (WHERE basis = 'applied' AND bucket = 'SHIP') AS money_youliyou_fahuo,
       max(money) FILTER (WHERE basis = 'applied' AND bucket = 'DESC') AS money_youliyou_miaoshu,
       max(money) FILTER (WHERE basis = 'applied' AND bucket = 'QUAL') AS money_youliyou_zhiliang,
       max(money) FILTER (WHERE basis = 'finished' AND bucket = 'SHIP') AS money_youliyou_fahuo_success,
       max(money) FILTER (WHERE basis = 'finished' AND bucket = 'DESC') AS money_youliyou_miaoshu_success,
       max(money) FILTER (WHERE basis = 'finished' AND bucket = 'QUAL') AS money_youliyou_zhiliang_success,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'SHIP') AS mount_youliyou_fahuo_success_90day,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'DESC') AS mount_youliyou_miaoshu_success_90day,
       max(qty) FILTER (WHERE basis = '90d' AND bucket = 'QUAL') AS mount_youliyou_zhiliang_success_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'SHIP') AS money_youliyou_fahuo_success_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'DESC') AS money_youliyou_miaoshu_success_90day,
       max(money) FILTER (WHERE basis = '90d' AND bucket = 'QUAL') AS money_youliyou_zhiliang_success_90day
FROM (@refund_grid_by_day@) g
GROUP BY g.stat_date
