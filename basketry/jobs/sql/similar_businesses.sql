-- Common users of every two businesses that share one, ranked for each business.
WITH pairs AS (
  SELECT DISTINCT split_part(value, ',', 1) AS basket_id, split_part(value, ',', 2) AS item
  FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2
),
sizes AS (SELECT item, count(*) AS n FROM pairs GROUP BY item),
common AS (
  SELECT a.item, b.item AS other, count(*) AS common_users
  FROM pairs a JOIN pairs b ON a.basket_id = b.basket_id AND a.item <> b.item
  GROUP BY ALL
),
rated AS (
  SELECT c.*, c.common_users / (x.n + y.n - c.common_users) AS similarity
  FROM common c JOIN sizes x ON c.item = x.item JOIN sizes y ON c.other = y.item
)
SELECT item AS business_id, (row_number() OVER (PARTITION BY item ORDER BY similarity DESC, other))::INTEGER AS rank,
  other AS similar_id, common_users, similarity
FROM rated QUALIFY rank <= 10
