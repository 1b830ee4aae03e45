WITH cand AS (
  SELECT substring(c_phone, 1, 2) AS cntrycode, c_custkey, c_acctbal
  FROM wh_customer
  WHERE substring(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17')
)
SELECT cntrycode, count(*) AS numcust, sum(c_acctbal) AS totacctbal
FROM cand
WHERE c_acctbal * (SELECT count(*) FROM cand WHERE c_acctbal > 0.00)
      > (SELECT sum(c_acctbal) FROM cand WHERE c_acctbal > 0.00)
  AND NOT EXISTS (SELECT 1 FROM wh_orders o WHERE o.o_custkey = cand.c_custkey)
GROUP BY cntrycode
ORDER BY cntrycode
