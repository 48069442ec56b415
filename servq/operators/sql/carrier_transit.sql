WITH s AS (SELECT DISTINCT p.express_id, p.express_code, v.scan_epoch AS t, p.scan_status = '已签收' AS signed
           FROM parcel_scan p JOIN (SELECT DISTINCT express_time, scan_epoch FROM (@parcel_scan_validated@)) v USING (express_time)
           WHERE v.scan_epoch IS NOT NULL),
e AS (SELECT express_id, express_code, t, t - lag(t) OVER (PARTITION BY express_id, express_code ORDER BY t) AS gap
      FROM (SELECT DISTINCT express_id, express_code, t FROM s)),
q AS (SELECT express_id, express_code, min(t) AS picked, max(gap) AS gap FROM e GROUP BY ALL),
z AS (SELECT express_id, express_code, min(t) AS signed FROM s WHERE signed GROUP BY ALL),
n AS (SELECT DISTINCT express_code, express_company FROM carrier)
SELECT express_company, CAST(make_timestamp((picked + 28800) * 1000000) AS DATE) AS pickup_day, count(*) AS parcels, count(signed) AS delivered,
       avg(signed - picked) / 86400 AS transit_avg, avg(gap) / 86400 AS silence_avg
FROM q LEFT JOIN z USING (express_id, express_code) LEFT JOIN n USING (express_code) GROUP BY ALL
