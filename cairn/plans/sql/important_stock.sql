WITH g AS (
  SELECT ps.ps_partkey, ps.ps_supplycost * ps.ps_availqty AS v
  FROM wh_partsupp ps
  JOIN wh_supplier s ON s.s_suppkey = ps.ps_suppkey
  JOIN wh_nation n ON n.n_nationkey = s.s_nationkey
  WHERE n.n_name = 'GERMANY'
)
SELECT ps_partkey, sum(v) AS value
FROM g GROUP BY ps_partkey
HAVING sum(v) > (SELECT sum(v) * 0.0001 FROM g)
ORDER BY value DESC
