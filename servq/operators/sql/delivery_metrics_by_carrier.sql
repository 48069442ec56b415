WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
fs AS (SELECT express_id, express_code, min((CASE WHEN regexp_full_match(express_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN CAST(epoch(try_strptime(express_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END)) AS first_scan FROM parcel_scan WHERE express_time > '2000-01-01 00:00:00' GROUP BY express_id, express_code),
ns AS (SELECT fs.express_id, c.express_company AS scan_carrier, fs.first_scan FROM fs JOIN carrier c ON c.express_code = fs.express_code),
coh AS (SELECT o.*, (DATE '1970-01-01' + CAST(floor((o.pay_time + 28800) / 86400) AS INTEGER)) AS s, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(o.express_company, '.*韵达.*', '韵达快运', 'g'), '.*邮政.*|.*国内小包.*', '包裹/平邮', 'g'), '.*[e|E][m|M][s|S].*|^[e|E][y|Y][b|B]$', 'EMS', 'g'), '.*中通.*', '中通快递', 'g'), '.*圆通.*', '圆通快递', 'g'), '.*申通.*', '申通快递', 'g'), '[^百世]*汇通.*|.*百世[^汇通]*', '汇通快运', 'g'), '.*顺丰.*', '顺丰速运', 'g'), '.*优速.*', '优速物流', 'g'), '.*龙邦.*', '龙邦物流', 'g'), '.*快捷.*', '快捷速递', 'g') AS carrier_name FROM sales_order o WHERE o.order_type = 1000 AND o.pay_time IS NOT NULL),
coh2 AS (SELECT coh.* FROM coh JOIN days ON days.s = coh.s WHERE coh.dt BETWEEN coh.s - 6 AND coh.s + 3),
cr AS (SELECT coh2.s, coh2.carrier_name, coh2.order_id, coh2.pay_time, coh2.send_time, ns.first_scan FROM coh2 LEFT JOIN ns ON ns.express_id = coh2.express_id AND ns.scan_carrier = coh2.carrier_name),
rf AS (SELECT order_id, apply_time, dt FROM refund WHERE refund_type = 1),
kept AS (SELECT cr.* FROM cr LEFT JOIN rf ON rf.order_id = cr.order_id AND rf.dt BETWEEN cr.s AND cr.s + 3 WHERE rf.apply_time IS NULL OR rf.apply_time - cr.pay_time > 259200),
sc AS (SELECT s, carrier_name, count(DISTINCT order_id) AS all_orders,
       count(DISTINCT order_id) FILTER (WHERE send_time - pay_time > 0 AND send_time - pay_time <= 259200) AS send_intime_orders,
       count(DISTINCT order_id) FILTER (WHERE first_scan - pay_time > 0 AND first_scan - pay_time <= 259200) AS express_intime_orders
FROM kept GROUP BY s, carrier_name),
dl AS (SELECT s, carrier_name, CAST(sum(send_time - pay_time) FILTER (WHERE send_time > pay_time) AS DOUBLE) / (count(*) FILTER (WHERE send_time > pay_time) * 86400) AS send_time_avg,
       CAST(sum(first_scan - pay_time) FILTER (WHERE first_scan > pay_time) AS DOUBLE) / (count(*) FILTER (WHERE first_scan > pay_time) * 86400) AS express_time_avg,
       count(DISTINCT order_id) FILTER (WHERE send_time > pay_time AND first_scan IS NULL) AS non_express_num,
       count(DISTINCT order_id) FILTER (WHERE first_scan IS NOT NULL AND first_scan <= send_time) AS bad_express_num
FROM cr GROUP BY s, carrier_name)
SELECT dl.s AS stat_date, dl.carrier_name, COALESCE(sc.all_orders, 0) AS all_orders, COALESCE(sc.send_intime_orders, 0) AS send_intime_orders,
       COALESCE(sc.express_intime_orders, 0) AS express_intime_orders, dl.send_time_avg, dl.express_time_avg,
       dl.non_express_num, dl.bad_express_num
FROM dl LEFT JOIN sc ON sc.s = dl.s AND sc.carrier_name IS NOT DISTINCT FROM dl.carrier_name
