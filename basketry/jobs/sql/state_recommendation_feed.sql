-- Level-wise mining within each state, then the surest rule for every open business that a user lacks.
WITH RECURSIVE
listed AS (SELECT DISTINCT business_id, state, name, is_open FROM business WHERE state IS NOT NULL),
all_baskets AS (
  SELECT state, user_id, list_sort(list(DISTINCT business_id)) AS items
  FROM review JOIN listed USING (business_id) WHERE user_id IS NOT NULL GROUP BY ALL
),
params AS (SELECT state, greatest(5, ceil(count(*) / 200.0))::BIGINT AS s FROM all_baskets GROUP BY state),
levels(state, k, itemset, support) AS (
  SELECT state, 1, [item], count(*) FROM (SELECT state, unnest(items) AS item FROM all_baskets) JOIN params USING (state)
  GROUP BY state, item HAVING count(*) >= any_value(s)
  UNION ALL
  SELECT l.state, any_value(l.k) + 1, list_append(l.itemset, x), count(*)
  FROM levels l JOIN params p ON p.state = l.state
  JOIN all_baskets b ON b.state = l.state AND list_has_all(b.items, l.itemset)
  CROSS JOIN unnest(b.items) AS u(x) WHERE x > l.itemset[-1]
  GROUP BY l.state, l.itemset, x HAVING count(*) >= any_value(p.s)
),
rules AS (
  SELECT x.state, x.itemset AS antecedent, r.consequent, r.support / x.support AS confidence
  FROM (SELECT state, unnest(itemset) AS consequent, itemset, support FROM levels WHERE k > 1) r
  JOIN levels x ON x.state = r.state AND x.itemset = list_filter(r.itemset, lambda i: i <> r.consequent)
),
surest AS (
  SELECT b.state, b.user_id, r.consequent AS business_id, max(r.confidence) AS confidence
  FROM all_baskets b JOIN rules r ON r.state = b.state AND list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent)
  GROUP BY ALL
)
SELECT s.state, user_id, (row_number() OVER (PARTITION BY s.state, user_id ORDER BY confidence DESC, business_id))::INTEGER AS rank,
  business_id, name, confidence
FROM surest s JOIN listed USING (business_id) WHERE is_open = 1 QUALIFY rank <= 10
