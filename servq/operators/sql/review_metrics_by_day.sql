WITH days AS (SELECT CAST(g.s AS DATE) AS s FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM sales_order) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(s)),
g AS (SELECT dt, count(*) FILTER (WHERE level != 0 AND quality != 0) AS gi, count(*) AS ga, count(*) FILTER (WHERE level >= 4) AS gf
      FROM goods_review WHERE status = 0 GROUP BY dt),
o AS (SELECT dt, count(*) AS oa FROM order_review WHERE status = 0 AND fast != 0 GROUP BY dt)
SELECT days.s AS stat_date, COALESCE(g.gi, 0) AS goods_initiative_comment, COALESCE(g.ga, 0) AS goods_all_comment,
       COALESCE(o.oa, 0) AS order_all_comment, COALESCE(g.gf, 0) AS goods_favourable_comment
FROM days LEFT JOIN g ON g.dt = days.s LEFT JOIN o ON o.dt = days.s
