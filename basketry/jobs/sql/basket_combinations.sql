WITH pairs AS (
  SELECT split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
),
d AS (SELECT DISTINCT basket_id, item FROM pairs)
SELECT a.basket_id, [a.item, b.item] AS itemset
FROM d a JOIN d b ON a.basket_id = b.basket_id AND a.item < b.item
