WITH fs AS (SELECT express_id, express_code, min((CASE WHEN regexp_full_match(express_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN CAST(epoch(try_strptime(express_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END)) AS first_scan FROM parcel_scan WHERE express_time > '2000-01-01 00:00:00' GROUP BY express_id, express_code)
SELECT * FROM fs
