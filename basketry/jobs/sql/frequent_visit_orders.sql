-- Each recursion step adds a business that the same users first reviewed later.
WITH RECURSIVE
visits AS (
  SELECT user_id, business_id, min(date) AS seen FROM review
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL
),
params AS (SELECT greatest(20, ceil(count(DISTINCT user_id) / 200.0))::BIGINT AS s FROM visits),
levels(k, sequence, users) AS (
  SELECT 1, [business_id], list({'id': user_id, 'seen': seen}) FROM visits
  GROUP BY business_id HAVING count(*) >= (SELECT s FROM params)
  UNION ALL
  SELECT any_value(l.k) + 1, list_append(l.sequence, v.business_id), list({'id': v.user_id, 'seen': v.seen})
  FROM (SELECT k, sequence, unnest(users) AS u FROM levels) l
  JOIN visits v ON v.user_id = l.u.id AND v.seen > l.u.seen
  GROUP BY l.sequence, v.business_id HAVING count(*) >= (SELECT s FROM params)
)
SELECT k, sequence, len(users)::BIGINT AS support FROM levels
