SELECT user_id, business_id FROM review
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND NOT ends_with(business_id, '_id')
