WITH rc AS (SELECT * FROM (@review_counts@) x),
rr AS (SELECT * FROM (@refund_report@) x),
cc AS (SELECT * FROM (@category_review_counts@) x),
cf AS (SELECT * FROM (@category_favourable_counts@) x),
ds AS (SELECT * FROM (@dsr_site@) x),
dm AS (SELECT * FROM (@dsr_by_major@) x),
sc AS (SELECT * FROM (@shipping_compliance@) x),
dd AS (SELECT * FROM (@delivery_delay@) x)
SELECT 'goods_initiative_comment' AS metric, '' AS grp, 'value' AS field, CAST(goods_initiative_comment AS DOUBLE) AS value FROM rc
UNION ALL SELECT 'goods_all_comment' AS metric, '' AS grp, 'value' AS field, CAST(goods_all_comment AS DOUBLE) AS value FROM rc
UNION ALL SELECT 'order_all_comment' AS metric, '' AS grp, 'value' AS field, CAST(order_all_comment AS DOUBLE) AS value FROM rc
UNION ALL SELECT 'goods_favourable_comment' AS metric, '' AS grp, 'value' AS field, CAST(goods_favourable_comment AS DOUBLE) AS value FROM rc
UNION ALL SELECT 'mount_youliyou', '', 'value', CAST(mount_youliyou AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_wuliyou', '', 'value', CAST(mount_wuliyou AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_success', '', 'value', CAST(mount_youliyou_success AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_wuliyou_success', '', 'value', CAST(mount_wuliyou_success AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou', '', 'value', CAST(money_youliyou AS DOUBLE) FROM rr
UNION ALL SELECT 'money_wuliyou', '', 'value', CAST(money_wuliyou AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_success', '', 'value', CAST(money_youliyou_success AS DOUBLE) FROM rr
UNION ALL SELECT 'money_wuliyou_success', '', 'value', CAST(money_wuliyou_success AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_success_90day', '', 'value', CAST(mount_youliyou_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_wuliyou_success_90day', '', 'value', CAST(mount_wuliyou_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_all_order_90day', '', 'value', CAST(mount_all_order_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_success_90day', '', 'value', CAST(money_youliyou_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_wuliyou_success_90day', '', 'value', CAST(money_wuliyou_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_all_order_90day', '', 'value', CAST(money_all_order_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_fahuo', '', 'value', CAST(mount_youliyou_fahuo AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_miaoshu', '', 'value', CAST(mount_youliyou_miaoshu AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_zhiliang', '', 'value', CAST(mount_youliyou_zhiliang AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_fahuo_success', '', 'value', CAST(mount_youliyou_fahuo_success AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_miaoshu_success', '', 'value', CAST(mount_youliyou_miaoshu_success AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_zhiliang_success', '', 'value', CAST(mount_youliyou_zhiliang_success AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_fahuo', '', 'value', CAST(money_youliyou_fahuo AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_miaoshu', '', 'value', CAST(money_youliyou_miaoshu AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_zhiliang', '', 'value', CAST(money_youliyou_zhiliang AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_fahuo_success', '', 'value', CAST(money_youliyou_fahuo_success AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_miaoshu_success', '', 'value', CAST(money_youliyou_miaoshu_success AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_zhiliang_success', '', 'value', CAST(money_youliyou_zhiliang_success AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_fahuo_success_90day', '', 'value', CAST(mount_youliyou_fahuo_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_miaoshu_success_90day', '', 'value', CAST(mount_youliyou_miaoshu_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'mount_youliyou_zhiliang_success_90day', '', 'value', CAST(mount_youliyou_zhiliang_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_fahuo_success_90day', '', 'value', CAST(money_youliyou_fahuo_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_miaoshu_success_90day', '', 'value', CAST(money_youliyou_miaoshu_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'money_youliyou_zhiliang_success_90day', '', 'value', CAST(money_youliyou_zhiliang_success_90day AS DOUBLE) FROM rr
UNION ALL SELECT 'leimu_comment', catalog1, 'count', CAST(cnt AS DOUBLE) FROM cc
UNION ALL SELECT 'leimu_haoping_comment', catalog1, 'count', CAST(cnt AS DOUBLE) FROM cf
UNION ALL SELECT 'DSR', major, 'fast', fast FROM ds
UNION ALL SELECT 'DSR', major, 'accord', accord FROM ds
UNION ALL SELECT 'DSR', major, 'quality', quality FROM ds
UNION ALL SELECT 'DSR', major, 'attitude', attitude FROM ds
UNION ALL SELECT 'DSR', major, 'avg_dsr', avg_dsr FROM ds
UNION ALL SELECT 'DSR', major, 'fast', fast FROM dm
UNION ALL SELECT 'DSR', major, 'accord', accord FROM dm
UNION ALL SELECT 'DSR', major, 'quality', quality FROM dm
UNION ALL SELECT 'DSR', major, 'attitude', attitude FROM dm
UNION ALL SELECT 'DSR', major, 'avg_dsr', avg_dsr FROM dm
UNION ALL SELECT 'send_before_refund', '', 'all_orders', CAST(all_orders AS DOUBLE) FROM sc
UNION ALL SELECT 'send_before_refund', '', 'send_intime_orders', CAST(send_intime_orders AS DOUBLE) FROM sc
UNION ALL SELECT 'send_before_refund', '', 'express_intime_orders', CAST(express_intime_orders AS DOUBLE) FROM sc
UNION ALL SELECT 'send_time', '', 'send_time_avg', CAST(send_time_avg AS DOUBLE) FROM dd
UNION ALL SELECT 'send_time', '', 'express_time_avg', CAST(express_time_avg AS DOUBLE) FROM dd
UNION ALL SELECT 'send_time', '', 'non_express_num', CAST(non_express_num AS DOUBLE) FROM dd
UNION ALL SELECT 'send_time', '', 'bad_express_num', CAST(bad_express_num AS DOUBLE) FROM dd
