-- Every order basket grows each of its sets by one greater brand per step.
WITH RECURSIVE
baskets AS (
  SELECT l_orderkey, list_sort(list(DISTINCT p_brand)) AS items
  FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL GROUP BY l_orderkey
),
merged AS (SELECT items, count(*) AS n FROM baskets GROUP BY items),
sets(itemset, items, n) AS (
  SELECT [x], items, n FROM merged CROSS JOIN unnest(items) AS u(x)
  UNION ALL
  SELECT list_append(itemset, x), items, n FROM sets CROSS JOIN unnest(items) AS u(x) WHERE x > itemset[-1]
)
SELECT len(itemset)::INTEGER AS k, itemset, sum(n)::BIGINT AS support FROM sets GROUP BY itemset
