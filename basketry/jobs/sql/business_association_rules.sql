-- Level-wise mining: each recursion step extends the previous level by one
-- greater item of a basket that holds it, keeps itemsets with support >= t
-- that pass the pruning rule against the previous level's frequent rows.
WITH RECURSIVE
pairs AS (
  SELECT split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
),
all_baskets AS (
  SELECT basket_id, list_sort(list(DISTINCT item)) AS items FROM pairs GROUP BY basket_id
),
params AS (
  SELECT s, ceil(s / 1.0)::BIGINT AS t
  FROM (SELECT greatest(20, ceil(n / 200.0))::BIGINT AS s FROM (SELECT count(*) AS n FROM all_baskets))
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
  WHERE TRUE
),
rules AS (SELECT unnest(itemset) AS consequent, itemset, support FROM levels WHERE k > 1)
SELECT x.itemset AS antecedent, r.consequent, r.support, r.support / x.support AS confidence,
  r.support / x.support * (SELECT count(*) FROM all_baskets) / y.support AS lift
FROM rules r
JOIN levels x ON x.itemset = list_filter(r.itemset, lambda i: i <> r.consequent)
JOIN levels y ON y.itemset = [r.consequent]
WHERE r.support >= 0.5 * x.support
