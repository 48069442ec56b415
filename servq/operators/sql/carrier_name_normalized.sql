SELECT express_company, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(express_company, '.*韵达.*', '韵达快运', 'g'), '.*邮政.*|.*国内小包.*', '包裹/平邮', 'g'), '.*[e|E][m|M][s|S].*|^[e|E][y|Y][b|B]$', 'EMS', 'g'), '.*中通.*', '中通快递', 'g'), '.*圆通.*', '圆通快递', 'g'), '.*申通.*', '申通快递', 'g'), '[^百世]*汇通.*|.*百世[^汇通]*', '汇通快运', 'g'), '.*顺丰.*', '顺丰速运', 'g'), '.*优速.*', '优速物流', 'g'), '.*龙邦.*', '龙邦物流', 'g'), '.*快捷.*', '快捷速递', 'g') AS carrier_name FROM (SELECT DISTINCT express_company FROM sales_order)
