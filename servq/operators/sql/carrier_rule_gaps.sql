WITH g AS (SELECT express_company AS typed_name, carrier_name FROM (@carrier_name_normalized@)
           WHERE express_company IS NOT NULL AND carrier_name NOT IN (SELECT express_company FROM carrier WHERE express_company IS NOT NULL)),
o AS (SELECT g.*, order_id, express_id FROM sales_order JOIN g ON express_company = typed_name),
n AS (SELECT typed_name, carrier_name, count(DISTINCT order_id) AS orders FROM o GROUP BY ALL),
s AS (SELECT typed_name, c.express_company AS scanned_by, count(DISTINCT order_id) AS seen
      FROM o JOIN parcel_scan USING (express_id) JOIN carrier c USING (express_code) WHERE c.express_company IS NOT NULL GROUP BY ALL),
b AS (SELECT DISTINCT ON (typed_name) * FROM s ORDER BY typed_name, seen DESC, scanned_by)
SELECT typed_name, carrier_name, orders, scanned_by, COALESCE(seen, 0) AS seen FROM n LEFT JOIN b USING (typed_name)
