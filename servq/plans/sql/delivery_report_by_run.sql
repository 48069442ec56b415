SELECT CAST(epoch(CAST(m.stat_date AS TIMESTAMP)) AS BIGINT) - 28800 AS id, m.stat_date, m.all_orders, m.send_intime_orders, m.express_intime_orders, m.send_time_avg, m.express_time_avg, m.non_express_num, m.bad_express_num
FROM (@delivery_metrics_by_day@) m
