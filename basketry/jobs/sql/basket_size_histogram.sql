WITH pairs AS (
  SELECT split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
)
SELECT n_items, count(*) AS baskets
FROM (SELECT basket_id, count(DISTINCT item)::INTEGER AS n_items FROM pairs GROUP BY basket_id)
GROUP BY n_items
