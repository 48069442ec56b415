WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
paid AS (SELECT o.*, n.carrier_name, DATE '1970-01-01' + CAST(floor((o.pay_time + 28800) / 86400) AS INTEGER) AS s
         FROM sales_order o LEFT JOIN (@carrier_name_normalized@) n ON n.express_company = o.express_company WHERE o.order_type = 1000),
scans AS (SELECT f.express_id, c.express_company AS carrier_name, f.first_scan FROM (@first_parcel_scan@) f JOIN carrier c USING (express_code)),
cohort AS (SELECT p.s AS stat_date, p.shop_id, p.order_id, p.pay_time, p.send_time, p.express_id, scans.first_scan
           FROM paid p JOIN days USING (s) LEFT JOIN scans ON scans.express_id = p.express_id AND scans.carrier_name = p.carrier_name
           WHERE p.dt BETWEEN p.s - 6 AND p.s + 3),
shared AS (SELECT express_id FROM sales_order WHERE express_id <> '' GROUP BY express_id HAVING count(DISTINCT shop_id) > 1)
SELECT stat_date, shop_id, order_id, 'no_scan' AS problem FROM cohort WHERE send_time > pay_time AND first_scan IS NULL
UNION SELECT stat_date, shop_id, order_id, 'early_scan' FROM cohort WHERE first_scan <= send_time
UNION SELECT stat_date, shop_id, order_id, 'shared_number' FROM cohort JOIN shared USING (express_id)
