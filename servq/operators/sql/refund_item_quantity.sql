WITH q AS (SELECT mid, sum(amount) AS qty FROM order_item GROUP BY mid)
SELECT r.rid, r.dt, r.mid, CAST(q.qty AS BIGINT) AS qty FROM refund r LEFT JOIN q ON q.mid = r.mid
