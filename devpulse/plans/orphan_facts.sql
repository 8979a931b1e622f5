-- Activity rows whose non-null repo_id has no repos row.
SELECT 'commits' AS table_name, repo_id, min(repo_full_name) AS repo_full_name, count(*) AS rows
FROM commits WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL) GROUP BY repo_id
UNION ALL
SELECT 'pull_requests', repo_id, min(repo_full_name), count(*)
FROM pull_requests WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL) GROUP BY repo_id
UNION ALL
SELECT 'issues', repo_id, min(repo_full_name), count(*)
FROM issues WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL) GROUP BY repo_id
