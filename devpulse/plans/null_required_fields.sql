-- Per raw table and required field: rows where that field is null.
SELECT * FROM (
  SELECT 'repos' AS table_name, 'repo_id' AS column_name, count(*) FILTER (WHERE repo_id IS NULL) AS null_rows FROM repos
  UNION ALL SELECT 'repos', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM repos
  UNION ALL SELECT 'commits', 'sha', count(*) FILTER (WHERE sha IS NULL) FROM commits
  UNION ALL SELECT 'commits', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM commits
  UNION ALL SELECT 'commits', 'repo_full_name', count(*) FILTER (WHERE repo_full_name IS NULL) FROM commits
  UNION ALL SELECT 'commits', 'committed_at', count(*) FILTER (WHERE committed_at IS NULL) FROM commits
  UNION ALL SELECT 'pull_requests', 'pr_id', count(*) FILTER (WHERE pr_id IS NULL) FROM pull_requests
  UNION ALL SELECT 'pull_requests', 'pr_number', count(*) FILTER (WHERE pr_number IS NULL) FROM pull_requests
  UNION ALL SELECT 'pull_requests', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM pull_requests
  UNION ALL SELECT 'pull_requests', 'repo_full_name', count(*) FILTER (WHERE repo_full_name IS NULL) FROM pull_requests
  UNION ALL SELECT 'pull_requests', 'state', count(*) FILTER (WHERE state IS NULL) FROM pull_requests
  UNION ALL SELECT 'issues', 'issue_id', count(*) FILTER (WHERE issue_id IS NULL) FROM issues
  UNION ALL SELECT 'issues', 'issue_number', count(*) FILTER (WHERE issue_number IS NULL) FROM issues
  UNION ALL SELECT 'issues', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM issues
  UNION ALL SELECT 'issues', 'repo_full_name', count(*) FILTER (WHERE repo_full_name IS NULL) FROM issues
  UNION ALL SELECT 'issues', 'state', count(*) FILTER (WHERE state IS NULL) FROM issues
  UNION ALL SELECT 'contributors', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM contributors
  UNION ALL SELECT 'contributors', 'repo_full_name', count(*) FILTER (WHERE repo_full_name IS NULL) FROM contributors
  UNION ALL SELECT 'contributors', 'contributions', count(*) FILTER (WHERE contributions IS NULL) FROM contributors
) WHERE null_rows > 0
