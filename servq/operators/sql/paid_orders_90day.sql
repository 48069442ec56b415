WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order),
paid AS (SELECT o.* FROM sales_order o, p WHERE o.dt BETWEEN p.d - 100 AND p.d - 1 AND o.pay_time >= (CAST(epoch(CAST(p.d - 90 AS TIMESTAMP)) AS BIGINT) - 28800) AND o.pay_time < (CAST(epoch(CAST(p.d AS TIMESTAMP)) AS BIGINT) - 28800))
SELECT (SELECT CAST(sum(i.amount) AS BIGINT) FROM paid o JOIN order_item i ON i.order_id = o.order_id, p
        WHERE i.dt BETWEEN p.d - 100 AND p.d - 1) AS qty_sold,
       (SELECT CAST(sum(total_price) AS DECIMAL(28,2)) FROM paid) AS sales
