SELECT n.n_name AS nation, CAST(extract(year FROM o.o_orderdate) AS INTEGER) AS o_year,
       sum(l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity) AS sum_profit
FROM wh_part p
JOIN wh_lineitem l ON l.l_partkey = p.p_partkey
JOIN wh_partsupp ps ON ps.ps_partkey = l.l_partkey AND ps.ps_suppkey = l.l_suppkey
JOIN wh_supplier s ON s.s_suppkey = l.l_suppkey
JOIN wh_orders o ON o.o_orderkey = l.l_orderkey
JOIN wh_nation n ON n.n_nationkey = s.s_nationkey
WHERE p.p_name LIKE '%green%'
GROUP BY 1, 2
ORDER BY 1, 2 DESC
