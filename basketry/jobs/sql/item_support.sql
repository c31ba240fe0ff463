WITH pairs AS (
  SELECT split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
)
SELECT item, count(DISTINCT basket_id) AS support FROM pairs GROUP BY item
