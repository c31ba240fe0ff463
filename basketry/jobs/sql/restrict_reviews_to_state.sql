SELECT review_id, user_id, business_id, stars, date
FROM review
WHERE business_id IN (SELECT business_id FROM business WHERE state = 'NV')
