WITH expected AS (
  SELECT user_id, business_id, count(*) AS n FROM review
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL
),
found AS (
  SELECT split_part(value, ',', 1) AS user_id, split_part(value, ',', 2) AS business_id, count(*) AS n FROM pair_lines
  WHERE NOT ends_with(value, '_id') AND len(string_split(value, ',')) = 2 GROUP BY ALL
)
SELECT user_id, business_id, coalesce(e.n, 0) AS review_rows, coalesce(f.n, 0) AS file_lines
FROM expected e FULL JOIN found f USING (user_id, business_id)
WHERE coalesce(e.n, 0) <> coalesce(f.n, 0)
