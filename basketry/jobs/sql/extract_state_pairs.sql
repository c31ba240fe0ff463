SELECT user_id, business_id FROM review
WHERE user_id IS NOT NULL
  AND business_id IN (SELECT business_id FROM business WHERE state = 'NV')
