-- Row count of every published model, stated from the raw tables.
SELECT 'staging' AS layer, 'stg_repos' AS model, (SELECT count(*) FROM repos) AS row_count
UNION ALL SELECT 'staging', 'stg_commits', (SELECT count(*) FROM commits)
UNION ALL SELECT 'staging', 'stg_pull_requests', (SELECT count(DISTINCT pr_id) FROM pull_requests)
UNION ALL SELECT 'staging', 'stg_issues', (SELECT count(*) FROM issues)
UNION ALL SELECT 'staging', 'stg_contributors', (SELECT count(*) FROM contributors)
UNION ALL SELECT 'analytics', 'dim_repos', (SELECT count(*) FROM repos)
UNION ALL SELECT 'analytics', 'dim_users', (SELECT count(DISTINCT author_login) FROM commits)
UNION ALL SELECT 'analytics', 'fct_commits', (SELECT count(*) FROM commits)
UNION ALL SELECT 'analytics', 'fct_pull_requests', (SELECT count(DISTINCT pr_id) FROM pull_requests)
UNION ALL SELECT 'analytics', 'fct_issues', (SELECT count(*) FROM issues)
UNION ALL SELECT 'analytics', 'agg_repo_activity',
  (SELECT count(*) FROM (SELECT DISTINCT repo_id, repo_full_name FROM commits))
UNION ALL SELECT 'analytics', 'agg_language_trends',
  (SELECT count(DISTINCT language) FROM repos)
UNION ALL SELECT 'analytics', 'agg_contributor_stats',
  (SELECT count(*) FROM (SELECT DISTINCT author_login, repo_id, repo_full_name FROM commits
                         WHERE author_login IS NOT NULL))
