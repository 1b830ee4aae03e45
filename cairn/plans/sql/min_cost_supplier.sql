WITH offers AS (
  SELECT s.s_acctbal, s.s_name, n.n_name, p.p_partkey, p.p_mfgr, s.s_address, s.s_phone,
         s.s_comment, ps.ps_supplycost
  FROM wh_part p
  JOIN wh_partsupp ps ON ps.ps_partkey = p.p_partkey
  JOIN wh_supplier s ON s.s_suppkey = ps.ps_suppkey
  JOIN wh_nation n ON n.n_nationkey = s.s_nationkey
  JOIN wh_region r ON r.r_regionkey = n.n_regionkey
  WHERE p.p_size = 15 AND p.p_type LIKE '%BRASS' AND r.r_name = 'EUROPE'
), lowest AS (
  SELECT p_partkey, min(ps_supplycost) AS c FROM offers GROUP BY p_partkey
)
SELECT o.s_acctbal, o.s_name, o.n_name, o.p_partkey, o.p_mfgr, o.s_address, o.s_phone, o.s_comment
FROM offers o JOIN lowest l ON l.p_partkey = o.p_partkey AND o.ps_supplycost = l.c
ORDER BY o.s_acctbal DESC, o.n_name, o.s_name, o.p_partkey
LIMIT 100
