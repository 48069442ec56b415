WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
fs AS (SELECT express_id, express_code, min((CASE WHEN regexp_full_match(express_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN CAST(epoch(try_strptime(express_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END)) AS first_scan FROM parcel_scan WHERE express_time > '2000-01-01 00:00:00' GROUP BY express_id, express_code),
ns AS (SELECT fs.express_id, c.express_company AS scan_carrier, fs.first_scan FROM fs JOIN carrier c ON c.express_code = fs.express_code),
coh AS (SELECT o.*, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(o.express_company, '.*韵达.*', '韵达快运', 'g'), '.*邮政.*|.*国内小包.*', '包裹/平邮', 'g'), '.*[e|E][m|M][s|S].*|^[e|E][y|Y][b|B]$', 'EMS', 'g'), '.*中通.*', '中通快递', 'g'), '.*圆通.*', '圆通快递', 'g'), '.*申通.*', '申通快递', 'g'), '[^百世]*汇通.*|.*百世[^汇通]*', '汇通快运', 'g'), '.*顺丰.*', '顺丰速运', 'g'), '.*优速.*', '优速物流', 'g'), '.*龙邦.*', '龙邦物流', 'g'), '.*快捷.*', '快捷速递', 'g') AS carrier_name FROM sales_order o, p WHERE o.dt BETWEEN p.d - 10 AND p.d - 1 AND o.order_type = 1000 AND o.pay_time >= (CAST(epoch(CAST(p.d - 4 AS TIMESTAMP)) AS BIGINT) - 28800) AND o.pay_time < (CAST(epoch(CAST(p.d - 3 AS TIMESTAMP)) AS BIGINT) - 28800)),
cr AS (SELECT coh.order_id, coh.pay_time, coh.send_time, coh.express_id, coh.carrier_name, ns.first_scan FROM coh LEFT JOIN ns ON ns.express_id = coh.express_id AND ns.scan_carrier = coh.carrier_name)
SELECT * FROM cr
