-- Row count of every activity table.
SELECT 'repos' AS table_name, count(*) AS row_count FROM repos
UNION ALL SELECT 'tracked_repos', count(*) FROM tracked_repos
UNION ALL SELECT 'commits', count(*) FROM commits
UNION ALL SELECT 'pull_requests', count(*) FROM pull_requests
UNION ALL SELECT 'issues', count(*) FROM issues
UNION ALL SELECT 'contributors', count(*) FROM contributors
UNION ALL SELECT 'api_pages', count(*) FROM api_pages
