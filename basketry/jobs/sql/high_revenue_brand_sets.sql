-- Every order grows each of its brand sets by one greater brand per step, adding up what the brands earned.
WITH RECURSIVE
sales AS (
  SELECT l_orderkey, p_brand, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM lineitem JOIN part ON l_partkey = p_partkey
  WHERE p_brand IS NOT NULL AND l_extendedprice * (1 - l_discount) > 0 AND isfinite(l_extendedprice * (1 - l_discount))
  GROUP BY ALL
),
sets(l_orderkey, itemset, revenue) AS (
  SELECT l_orderkey, [p_brand], revenue FROM sales
  UNION ALL
  SELECT s.l_orderkey, list_append(itemset, p_brand), s.revenue + o.revenue
  FROM sets s JOIN sales o ON s.l_orderkey = o.l_orderkey AND o.p_brand > s.itemset[-1]
)
SELECT len(itemset)::INTEGER AS k, itemset, count(*) AS orders, sum(revenue) AS revenue
FROM sets GROUP BY itemset HAVING sum(revenue) >= 0.0025 * (SELECT sum(revenue) FROM sales)
