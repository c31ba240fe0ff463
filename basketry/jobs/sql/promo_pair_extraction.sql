SELECT CAST(o.o_custkey AS VARCHAR) AS basket_id, CAST(l.l_partkey AS VARCHAR) AS item
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_custkey IS NOT NULL
  AND l.l_partkey IN (SELECT p_partkey FROM part WHERE p_type = 'PROMO')
