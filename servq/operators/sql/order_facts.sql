WITH orders AS (SELECT DISTINCT ON (order_id) * FROM sales_order ORDER BY order_id, dt DESC),
items AS (SELECT order_id, sum(amount) AS qty FROM (SELECT DISTINCT order_id, mid, amount FROM order_item) GROUP BY order_id),
requests AS (SELECT DISTINCT ON (rid) * FROM refund ORDER BY rid, dt DESC),
money AS (SELECT order_id, count(*) AS refunds,
                 sum(CASE WHEN refund_price_deal = 0 THEN refund_price_apply ELSE refund_price_deal END) FILTER (refund_status = 41) AS refunded
          FROM requests GROUP BY order_id),
scans AS (SELECT o.order_id, min(f.first_scan) AS first_scan
          FROM orders o JOIN (@carrier_name_normalized@) n ON n.express_company = o.express_company
          JOIN (@first_parcel_scan@) f ON f.express_id = o.express_id
          JOIN carrier c ON c.express_code = f.express_code AND c.express_company = n.carrier_name GROUP BY o.order_id),
ratings AS (SELECT order_id, avg(CASE WHEN accord > 0 THEN (fast + accord + quality + attitude) / 4.0 ELSE (fast + quality + attitude) / 3.0 END) AS rating
            FROM (SELECT DISTINCT * FROM order_review WHERE status = 0 AND fast <> 0) GROUP BY order_id)
SELECT o.order_id, o.shop_id, o.order_type, o.pay_time, o.send_time, o.total_price, CAST(qty AS BIGINT) AS qty,
       COALESCE(refunds, 0) AS refunds, CAST(refunded AS DECIMAL(28,2)) AS refunded, first_scan, rating
FROM orders o LEFT JOIN items USING (order_id) LEFT JOIN money USING (order_id) LEFT JOIN scans USING (order_id) LEFT JOIN ratings USING (order_id)
