WITH pairs AS (
  SELECT split_part(value, ',', 2) AS basket_id, split_part(value, ',', 1) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
)
SELECT basket_id, list_sort(list(DISTINCT item)) AS items, count(DISTINCT item)::INTEGER AS n_items
FROM pairs GROUP BY basket_id
