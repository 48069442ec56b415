SELECT shop_id, mayjor, CASE mayjor WHEN 0 THEN '未设定' WHEN 1 THEN '衣服' WHEN 2 THEN '鞋子' WHEN 3 THEN '包包' WHEN 4 THEN '配饰' WHEN 5 THEN '家居' WHEN 6 THEN '美妆' WHEN 7 THEN '综合' ELSE '未知' END AS major FROM shop
