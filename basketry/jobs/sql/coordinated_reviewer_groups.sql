-- Links from all pairs of reviews; the recursion carries each reviewer along them.
WITH RECURSIVE
visits AS (SELECT DISTINCT user_id, business_id, date FROM review WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
links AS (
  SELECT a.user_id AS a, b.user_id AS b
  FROM visits a JOIN visits b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    AND b.date BETWEEN a.date - INTERVAL 168 HOUR AND a.date + INTERVAL 168 HOUR
  GROUP BY ALL HAVING count(DISTINCT a.business_id) >= 3
),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS user_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
  (SELECT count(*) FROM links WHERE a = user_id) AS links
FROM groups
