SELECT rid, dt, apply_time, strftime(make_timestamp((apply_time + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS apply_local FROM refund
