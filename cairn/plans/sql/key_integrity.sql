WITH lines AS (SELECT DISTINCT * FROM wh_lineitem),
totals AS (
  SELECT l_orderkey, sum(round(l_extendedprice * (1 - l_discount) * (1 + l_tax), 2)) AS computed
  FROM lines GROUP BY l_orderkey
)
SELECT 'line_repeated' AS check_name,
       (SELECT count(*) FROM wh_lineitem) - (SELECT count(*) FROM lines) AS violations
UNION ALL
SELECT 'line_without_order', count(*) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL
SELECT 'line_without_partsupp', count(*) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM wh_partsupp p
                  WHERE p.ps_partkey = l.l_partkey AND p.ps_suppkey = l.l_suppkey)
UNION ALL
SELECT 'order_without_customer', count(*) FROM wh_orders o
WHERE NOT EXISTS (SELECT 1 FROM wh_customer c WHERE c.c_custkey = o.o_custkey)
UNION ALL
SELECT 'order_without_lines', count(*) FROM wh_orders o
WHERE NOT EXISTS (SELECT 1 FROM wh_lineitem l WHERE l.l_orderkey = o.o_orderkey)
UNION ALL
SELECT 'order_total_mismatch', count(*) FROM wh_orders o JOIN totals t ON t.l_orderkey = o.o_orderkey
WHERE o.o_totalprice <> t.computed
UNION ALL
SELECT 'segment_nonstandard', count(*) FROM wh_customer
WHERE c_mktsegment IS NULL
   OR c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
