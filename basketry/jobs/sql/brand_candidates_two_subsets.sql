-- Level-wise mining: each recursion step extends the previous level by one
-- greater item of a basket that holds it, keeps itemsets with support >= t
-- that pass the pruning rule against the previous level's frequent rows.
WITH RECURSIVE
pairs AS (
  SELECT CAST(l.l_orderkey AS VARCHAR) AS basket_id, p.p_brand AS item
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE p.p_brand IS NOT NULL
),
all_baskets AS (
  SELECT basket_id, list_sort(list(DISTINCT item)) AS items FROM pairs GROUP BY basket_id
),
params AS (
  SELECT s, ceil(s / 5.0)::BIGINT AS t
  FROM (SELECT ceil(n / 200.0)::BIGINT AS s FROM (SELECT count(*) AS n FROM all_baskets))
),
baskets AS (SELECT basket_id, items FROM all_baskets ),
levels(k, itemset, support) AS (
  SELECT 1, [item], count(*)
  FROM (SELECT basket_id, unnest(items) AS item FROM baskets)
  GROUP BY item
  HAVING count(*) >= (SELECT t FROM params)
  UNION ALL
  SELECT e.k, e.itemset, e.support FROM (
    SELECT any_value(l.k) + 1 AS k, list_append(l.itemset, x) AS itemset, count(*) AS support
    FROM levels l
    JOIN baskets b ON list_has_all(b.items, l.itemset)
    CROSS JOIN unnest(b.items) AS u(x)
    WHERE x > l.itemset[-1]
    GROUP BY l.itemset, x
    HAVING count(*) >= (SELECT t FROM params)
  ) e
  WHERE (SELECT count(*) FROM levels f, unnest(e.itemset) AS r(y)
          WHERE f.support >= (SELECT s FROM params)
            AND f.itemset = list_filter(e.itemset, lambda z: z <> y)) >= 2
)
SELECT k, itemset, support, support >= (SELECT s FROM params) AS is_frequent FROM levels
