SELECT rid, dt, refund_status, CAST((CASE WHEN refund_price_deal = 0 THEN refund_price_apply ELSE refund_price_deal END) AS DECIMAL(18,2)) AS settled FROM refund
