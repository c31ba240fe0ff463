SELECT review_id, count(*) AS copies FROM review GROUP BY review_id HAVING count(*) > 1
