-- Non-null pull-request and issue states other than exactly 'open' and 'closed'.
SELECT 'pull_requests' AS table_name, state, count(*) AS rows FROM pull_requests
WHERE state IS NOT NULL AND state NOT IN ('open', 'closed') GROUP BY state
UNION ALL
SELECT 'issues', state, count(*) FROM issues
WHERE state IS NOT NULL AND state NOT IN ('open', 'closed') GROUP BY state
