-- Activity rows whose repo_full_name differs from the repos row of their repo_id.
WITH a AS (
  SELECT 'commits' AS table_name, repo_id, repo_full_name FROM commits
  UNION ALL SELECT 'pull_requests', repo_id, repo_full_name FROM pull_requests
  UNION ALL SELECT 'issues', repo_id, repo_full_name FROM issues
  UNION ALL SELECT 'contributors', repo_id, repo_full_name FROM contributors
)
SELECT a.table_name, a.repo_id, a.repo_full_name, r.full_name AS expected_full_name, count(*) AS rows
FROM a JOIN repos r ON a.repo_id = r.repo_id
WHERE a.repo_full_name IS DISTINCT FROM r.full_name
GROUP BY a.table_name, a.repo_id, a.repo_full_name, r.full_name
