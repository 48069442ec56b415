SELECT order_id, dt, CASE WHEN send_time > pay_time THEN send_time - pay_time END AS ship_seconds,
       CAST(CASE WHEN send_time > pay_time THEN send_time - pay_time END AS DOUBLE) / 86400 AS ship_days,
       CASE WHEN send_time > pay_time THEN send_time - pay_time END <= 259200 AS within_72h
FROM sales_order
