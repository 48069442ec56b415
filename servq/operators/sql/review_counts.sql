WITH p AS (SELECT max(dt) + 1 AS d FROM sales_order)
SELECT (SELECT count(*) FROM goods_review, p WHERE dt = p.d - 1 AND status = 0 AND level != 0 AND quality != 0) AS goods_initiative_comment,
       (SELECT count(*) FROM goods_review, p WHERE dt = p.d - 1 AND status = 0) AS goods_all_comment,
       (SELECT count(*) FROM order_review, p WHERE dt = p.d - 1 AND status = 0 AND fast != 0) AS order_all_comment,
       (SELECT count(*) FROM goods_review, p WHERE dt = p.d - 1 AND status = 0 AND level >= 4) AS goods_favourable_comment
