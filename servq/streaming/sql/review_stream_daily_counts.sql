WITH d AS (SELECT DISTINCT dt FROM (SELECT dt FROM goods_review UNION ALL SELECT dt FROM order_review) u),
g AS (SELECT dt, count(*) FILTER (WHERE status = 0 AND level != 0 AND quality != 0) AS gi, count(*) FILTER (WHERE status = 0) AS ga,
             count(*) FILTER (WHERE status = 0 AND level >= 4) AS gf FROM goods_review GROUP BY dt),
o AS (SELECT dt, count(*) FILTER (WHERE status = 0 AND fast != 0) AS oa FROM order_review GROUP BY dt)
SELECT d.dt, COALESCE(g.gi, 0) AS goods_initiative_comment, COALESCE(g.ga, 0) AS goods_all_comment,
       COALESCE(o.oa, 0) AS order_all_comment, COALESCE(g.gf, 0) AS goods_favourable_comment
FROM d LEFT JOIN g ON g.dt = d.dt LEFT JOIN o ON o.dt = d.dt
