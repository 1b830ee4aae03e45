SELECT 'wh_region' AS table_name, count(*) AS rows FROM wh_region
UNION ALL SELECT 'wh_nation', count(*) FROM wh_nation
UNION ALL SELECT 'wh_supplier', count(*) FROM wh_supplier
UNION ALL SELECT 'wh_customer', count(*) FROM wh_customer
UNION ALL SELECT 'wh_part', count(*) FROM wh_part
UNION ALL SELECT 'wh_partsupp', count(*) FROM wh_partsupp
UNION ALL SELECT 'wh_orders', count(*) FROM wh_orders
UNION ALL SELECT 'wh_lineitem', count(*) FROM wh_lineitem
