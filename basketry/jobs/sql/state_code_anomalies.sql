SELECT state, upper(trim(state)) AS state_clean, count(*) AS rows
FROM business
WHERE state IS NOT NULL
GROUP BY state
HAVING state <> upper(trim(state)) AND upper(trim(state)) <> ''
