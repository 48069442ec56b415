SELECT d1, d1 - 3 AS d4, d1 - 9 AS d10, d1 - 89 AS d90, d1 - 99 AS d100,
       (CAST(epoch(CAST(d1 AS TIMESTAMP)) AS BIGINT) - 28800) AS id_d1, (CAST(epoch(CAST(d1 - 3 AS TIMESTAMP)) AS BIGINT) - 28800) AS id_d4, (CAST(epoch(CAST(d1 + 1 AS TIMESTAMP)) AS BIGINT) - 28800) AS end_d1
FROM (SELECT DISTINCT dt AS d1 FROM sales_order)
