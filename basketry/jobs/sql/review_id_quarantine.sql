SELECT review_id,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN business_id IS NULL THEN 'null_business'
            ELSE 'unknown_business' END AS reason
FROM review
WHERE user_id IS NULL OR business_id IS NULL
   OR business_id NOT IN (SELECT business_id FROM business)
