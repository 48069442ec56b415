SELECT express_id, express_code, express_time,
       CASE WHEN express_time > '2000-01-01 00:00:00' THEN (CASE WHEN regexp_full_match(express_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN CAST(epoch(try_strptime(express_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END) END AS scan_epoch,
       CASE WHEN express_time IS NULL OR express_time = '' THEN 'missing'
            WHEN NOT (express_time > '2000-01-01 00:00:00') THEN 'placeholder'
            WHEN (CASE WHEN regexp_full_match(express_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN CAST(epoch(try_strptime(express_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) - 28800 END) IS NULL THEN 'malformed' END AS problem
FROM parcel_scan
