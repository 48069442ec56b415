SELECT n.table_name, s.script_id, s.path FROM job_script s JOIN (VALUES ('ods_trade_order'), ('ods_trade_order_goods'), ('ods_after_sale_refund'), ('ods_risk_refund_waiver'), ('ods_goods_base'), ('ods_goods_review'), ('ods_shop_base'), ('ods_shop_review')) n(table_name)
ON s.body IS NOT NULL AND strpos(s.body, n.table_name) > 0
