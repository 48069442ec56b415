WITH p AS (SELECT max(dt) - 3 AS s FROM sales_order),
m AS (SELECT x.* FROM (@delivery_metrics_by_day@) x, p WHERE x.stat_date = p.s)
SELECT CAST(epoch(CAST(p.s AS TIMESTAMP)) AS BIGINT) - 28800 AS id, p.s AS stat_date, m.all_orders, m.send_intime_orders, m.express_intime_orders, m.send_time_avg, m.express_time_avg, m.non_express_num, m.bad_express_num
FROM p LEFT JOIN m ON true
