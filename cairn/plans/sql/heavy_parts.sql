SELECT l_partkey, count(*) AS lines
FROM wh_lineitem
GROUP BY l_partkey
HAVING count(*) >= 0.01 * (SELECT count(*) FROM wh_lineitem)
