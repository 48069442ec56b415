WITH grid AS (SELECT * FROM (@refund_grid_by_day@) g WHERE basis = '90d'),
paid AS (SELECT stat_date, qty AS sold_qty, money AS sales FROM grid WHERE bucket = 'PAID')
SELECT grid.stat_date, grid.bucket, grid.qty AS refund_qty, paid.sold_qty,
       CASE WHEN paid.sold_qty = 0 THEN NULL ELSE CAST(grid.qty AS DOUBLE) / CAST(paid.sold_qty AS DOUBLE) END AS qty_rate,
       grid.money AS refund_money, paid.sales,
       CASE WHEN paid.sales = 0 THEN NULL ELSE CAST(grid.money AS DOUBLE) / CAST(paid.sales AS DOUBLE) END AS money_rate
FROM grid JOIN paid ON paid.stat_date = grid.stat_date
WHERE grid.bucket <> 'PAID'
