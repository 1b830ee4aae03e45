WITH open_lines AS (
  SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity
  FROM wh_lineitem WHERE l_linestatus = 'O'
),
queue AS (
  SELECT l.*, sum(l_quantity) OVER (
    PARTITION BY l_partkey, l_suppkey ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber) AS asked
  FROM open_lines l LEFT JOIN wh_orders ON o_orderkey = l_orderkey
),
stock AS (SELECT DISTINCT ps_partkey, ps_suppkey, greatest(ps_availqty, 0) AS on_hand FROM wh_partsupp),
served AS (
  SELECT l_orderkey, l_linenumber, l_quantity,
         greatest(0, least(l_quantity, coalesce(on_hand, 0) - (asked - l_quantity))) AS allocated
  FROM queue LEFT JOIN stock ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
)
SELECT l_orderkey, l_linenumber, allocated::DECIMAL(15, 2) AS allocated,
       (l_quantity - allocated)::DECIMAL(15, 2) AS missing
FROM served
