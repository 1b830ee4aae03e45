SELECT c.c_name, c.c_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice, t.sum_qty
FROM wh_customer c
JOIN wh_orders o ON o.o_custkey = c.c_custkey
JOIN (SELECT l_orderkey, sum(l_quantity) AS sum_qty FROM wh_lineitem
      GROUP BY l_orderkey HAVING sum(l_quantity) > 300) t ON t.l_orderkey = o.o_orderkey
ORDER BY o.o_totalprice DESC, o.o_orderdate, o.o_orderkey
LIMIT 100
