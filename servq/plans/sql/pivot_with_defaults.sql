WITH long AS (SELECT * FROM (@metrics_to_long@) x),
spec(report, field, metric, grp, key_field) AS (VALUES
       ('review', 'goods_initiative_comment', 'goods_initiative_comment', '', 'value'),
       ('review', 'goods_all_comment', 'goods_all_comment', '', 'value'),
       ('review', 'order_all_comment', 'order_all_comment', '', 'value'),
       ('review', 'goods_favourable_comment', 'goods_favourable_comment', '', 'value'),
       ('review', 'leimu_comment_bags', 'leimu_comment', '女包', 'count'),
       ('review', 'leimu_comment_clothes', 'leimu_comment', '女装', 'count'),
       ('review', 'leimu_comment_shoes', 'leimu_comment', '女鞋', 'count'),
       ('review', 'leimu_comment_home', 'leimu_comment', '家居', 'count'),
       ('review', 'leimu_comment_beauty', 'leimu_comment', '美妆', 'count'),
       ('review', 'leimu_comment_accessories', 'leimu_comment', '配饰', 'count'),
       ('review', 'leimu_haoping_comment_bags', 'leimu_haoping_comment', '女包', 'count'),
       ('review', 'leimu_haoping_comment_clothes', 'leimu_haoping_comment', '女装', 'count'),
       ('review', 'leimu_haoping_comment_shoes', 'leimu_haoping_comment', '女鞋', 'count'),
       ('review', 'leimu_haoping_comment_home', 'leimu_haoping_comment', '家居', 'count'),
       ('review', 'leimu_haoping_comment_beauty', 'leimu_haoping_comment', '美妆', 'count'),
       ('review', 'leimu_haoping_comment_accessories', 'leimu_haoping_comment', '配饰', 'count'),
       ('review', 'dsr_clothes_fast', 'DSR', '衣服', 'fast'),
       ('review', 'dsr_clothes_accord', 'DSR', '衣服', 'accord'),
       ('review', 'dsr_clothes_quality', 'DSR', '衣服', 'quality'),
       ('review', 'dsr_clothes_attitude', 'DSR', '衣服', 'attitude'),
       ('review', 'dsr_clothes_avg', 'DSR', '衣服', 'avg_dsr'),
       ('review', 'dsr_shoes_fast', 'DSR', '鞋子', 'fast'),
       ('review', 'dsr_shoes_accord', 'DSR', '鞋子', 'accord'),
       ('review', 'dsr_shoes_quality', 'DSR', '鞋子', 'quality'),
       ('review', 'dsr_shoes_attitude', 'DSR', '鞋子', 'attitude'),
       ('review', 'dsr_shoes_avg', 'DSR', '鞋子', 'avg_dsr'),
       ('review', 'dsr_bags_fast', 'DSR', '包包', 'fast'),
       ('review', 'dsr_bags_accord', 'DSR', '包包', 'accord'),
       ('review', 'dsr_bags_quality', 'DSR', '包包', 'quality'),
       ('review', 'dsr_bags_attitude', 'DSR', '包包', 'attitude'),
       ('review', 'dsr_bags_avg', 'DSR', '包包', 'avg_dsr'),
       ('review', 'dsr_accessories_fast', 'DSR', '配饰', 'fast'),
       ('review', 'dsr_accessories_accord', 'DSR', '配饰', 'accord'),
       ('review', 'dsr_accessories_quality', 'DSR', '配饰', 'quality'),
       ('review', 'dsr_accessories_attitude', 'DSR', '配饰', 'attitude'),
       ('review', 'dsr_accessories_avg', 'DSR', '配饰', 'avg_dsr'),
       ('review', 'dsr_beauty_fast', 'DSR', '美妆', 'fast'),
       ('review', 'dsr_beauty_accord', 'DSR', '美妆', 'accord'),
       ('review', 'dsr_beauty_quality', 'DSR', '美妆', 'quality'),
       ('review', 'dsr_beauty_attitude', 'DSR', '美妆', 'attitude'),
       ('review', 'dsr_beauty_avg', 'DSR', '美妆', 'avg_dsr'),
       ('review', 'dsr_home_fast', 'DSR', '家居', 'fast'),
       ('review', 'dsr_home_accord', 'DSR', '家居', 'accord'),
       ('review', 'dsr_home_quality', 'DSR', '家居', 'quality'),
       ('review', 'dsr_home_attitude', 'DSR', '家居', 'attitude'),
       ('review', 'dsr_home_avg', 'DSR', '家居', 'avg_dsr'),
       ('review', 'dsr_site_fast', 'DSR', '全站', 'fast'),
       ('review', 'dsr_site_accord', 'DSR', '全站', 'accord'),
       ('review', 'dsr_site_quality', 'DSR', '全站', 'quality'),
       ('review', 'dsr_site_attitude', 'DSR', '全站', 'attitude'),
       ('review', 'dsr_site_avg', 'DSR', '全站', 'avg_dsr'),
       ('refund', 'mount_youliyou', 'mount_youliyou', '', 'value'),
       ('refund', 'mount_wuliyou', 'mount_wuliyou', '', 'value'),
       ('refund', 'mount_youliyou_success', 'mount_youliyou_success', '', 'value'),
       ('refund', 'mount_wuliyou_success', 'mount_wuliyou_success', '', 'value'),
       ('refund', 'money_youliyou', 'money_youliyou', '', 'value'),
       ('refund', 'money_wuliyou', 'money_wuliyou', '', 'value'),
       ('refund', 'money_youliyou_success', 'money_youliyou_success', '', 'value'),
       ('refund', 'money_wuliyou_success', 'money_wuliyou_success', '', 'value'),
       ('refund', 'mount_youliyou_success_90day', 'mount_youliyou_success_90day', '', 'value'),
       ('refund', 'mount_wuliyou_success_90day', 'mount_wuliyou_success_90day', '', 'value'),
       ('refund', 'mount_all_order_90day', 'mount_all_order_90day', '', 'value'),
       ('refund', 'money_youliyou_success_90day', 'money_youliyou_success_90day', '', 'value'),
       ('refund', 'money_wuliyou_success_90day', 'money_wuliyou_success_90day', '', 'value'),
       ('refund', 'money_all_order_90day', 'money_all_order_90day', '', 'value'),
       ('refund', 'mount_youliyou_fahuo', 'mount_youliyou_fahuo', '', 'value'),
       ('refund', 'mount_youliyou_miaoshu', 'mount_youliyou_miaoshu', '', 'value'),
       ('refund', 'mount_youliyou_zhiliang', 'mount_youliyou_zhiliang', '', 'value'),
       ('refund', 'mount_youliyou_fahuo_success', 'mount_youliyou_fahuo_success', '', 'value'),
       ('refund', 'mount_youliyou_miaoshu_success', 'mount_youliyou_miaoshu_success', '', 'value'),
       ('refund', 'mount_youliyou_zhiliang_success', 'mount_youliyou_zhiliang_success', '', 'value'),
       ('refund', 'money_youliyou_fahuo', 'money_youliyou_fahuo', '', 'value'),
       ('refund', 'money_youliyou_miaoshu', 'money_youliyou_miaoshu', '', 'value'),
       ('refund', 'money_youliyou_zhiliang', 'money_youliyou_zhiliang', '', 'value'),
       ('refund', 'money_youliyou_fahuo_success', 'money_youliyou_fahuo_success', '', 'value'),
       ('refund', 'money_youliyou_miaoshu_success', 'money_youliyou_miaoshu_success', '', 'value'),
       ('refund', 'money_youliyou_zhiliang_success', 'money_youliyou_zhiliang_success', '', 'value'),
       ('refund', 'mount_youliyou_fahuo_success_90day', 'mount_youliyou_fahuo_success_90day', '', 'value'),
       ('refund', 'mount_youliyou_miaoshu_success_90day', 'mount_youliyou_miaoshu_success_90day', '', 'value'),
       ('refund', 'mount_youliyou_zhiliang_success_90day', 'mount_youliyou_zhiliang_success_90day', '', 'value'),
       ('refund', 'money_youliyou_fahuo_success_90day', 'money_youliyou_fahuo_success_90day', '', 'value'),
       ('refund', 'money_youliyou_miaoshu_success_90day', 'money_youliyou_miaoshu_success_90day', '', 'value'),
       ('refund', 'money_youliyou_zhiliang_success_90day', 'money_youliyou_zhiliang_success_90day', '', 'value'),
       ('delivery', 'all_orders', 'send_before_refund', '', 'all_orders'),
       ('delivery', 'send_intime_orders', 'send_before_refund', '', 'send_intime_orders'),
       ('delivery', 'express_intime_orders', 'send_before_refund', '', 'express_intime_orders'),
       ('delivery', 'send_time_avg', 'send_time', '', 'send_time_avg'),
       ('delivery', 'express_time_avg', 'send_time', '', 'express_time_avg'),
       ('delivery', 'non_express_num', 'send_time', '', 'non_express_num'),
       ('delivery', 'bad_express_num', 'send_time', '', 'bad_express_num')),
v AS (SELECT metric, grp, field, max(value) AS value FROM long GROUP BY metric, grp, field)
SELECT spec.report, spec.field, CASE WHEN EXISTS (SELECT 1 FROM long l WHERE l.metric = spec.metric AND l.grp IS NOT DISTINCT FROM spec.grp AND l.field = spec.key_field) THEN v.value ELSE 0 END AS value
FROM spec LEFT JOIN v ON v.metric = spec.metric AND v.grp IS NOT DISTINCT FROM spec.grp AND v.field = spec.key_field
