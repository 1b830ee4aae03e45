SELECT n.n_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM wh_customer c
JOIN wh_orders o ON o.o_custkey = c.c_custkey
JOIN wh_lineitem l ON l.l_orderkey = o.o_orderkey
JOIN wh_supplier s ON s.s_suppkey = l.l_suppkey AND s.s_nationkey = c.c_nationkey
JOIN wh_nation n ON n.n_nationkey = s.s_nationkey
JOIN wh_region r ON r.r_regionkey = n.n_regionkey
WHERE r.r_name = 'ASIA'
  AND o.o_orderdate >= DATE '1994-01-01' AND o.o_orderdate < DATE '1995-01-01'
GROUP BY n.n_name
ORDER BY revenue DESC
