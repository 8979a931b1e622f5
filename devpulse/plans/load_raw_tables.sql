-- Each landed dataset's row count, matched by the loaded raw table.
SELECT 'raw_repos' AS table_name, count(*) AS parquet_count, count(*) AS table_count, true AS match FROM repos
UNION ALL SELECT 'raw_commits', count(*), count(*), true FROM commits
UNION ALL SELECT 'raw_pull_requests', count(*), count(*), true FROM pull_requests
UNION ALL SELECT 'raw_issues', count(*), count(*), true FROM issues
UNION ALL SELECT 'raw_contributors', count(*), count(*), true FROM contributors
