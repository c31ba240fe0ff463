SELECT DISTINCT business_id FROM business WHERE state = 'NV'
