-- The 45 data tests of the staging and analytics models, one row per rule.
WITH latest AS (
  SELECT * FROM pull_requests
  QUALIFY row_number() OVER (
    PARTITION BY pr_id
    ORDER BY ingested_at DESC NULLS LAST, updated_at DESC NULLS LAST,
             pr_number DESC NULLS LAST, repo_id DESC NULLS LAST, state DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST,
             comments DESC NULLS LAST, review_comments DESC NULLS LAST, commits DESC NULLS LAST,
             additions DESC NULLS LAST, deletions DESC NULLS LAST, changed_files DESC NULLS LAST,
             author_login DESC NULLS LAST, repo_full_name DESC NULLS LAST, title DESC NULLS LAST) = 1
), users AS (
  SELECT author_login AS user_login, count(*) AS total_commits FROM commits
  WHERE author_login IS NOT NULL GROUP BY author_login
), fpr AS (
  SELECT pr_id, repo_id, created_at, merged_at,
         CASE WHEN CAST(additions AS BIGINT) + deletions < 50 THEN 'small'
              WHEN CAST(additions AS BIGINT) + deletions < 250 THEN 'medium' ELSE 'large' END AS pr_size
  FROM latest
), fis AS (
  SELECT issue_id, repo_id,
         CASE WHEN comments = 0 THEN 'no discussion' WHEN comments < 5 THEN 'light discussion'
              ELSE 'heavy discussion' END AS discussion_level
  FROM issues
), rules AS (
  SELECT 'stg_repos' AS model, 'repo_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE repo_id IS NULL) AS failures FROM repos
  UNION ALL SELECT 'stg_repos', 'repo_full_name', 'not_null', count(*) FILTER (WHERE full_name IS NULL) FROM repos
  UNION ALL SELECT 'stg_repos', 'primary_language', 'not_null', count(*) FILTER (WHERE language IS NULL) FROM repos
  UNION ALL SELECT 'stg_repos', 'repo_id', 'unique', (SELECT count(*) FROM (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_repos', 'repo_full_name', 'unique', (SELECT count(*) FROM (SELECT full_name FROM repos WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_commits', 'commit_id', 'not_null', count(*) FILTER (WHERE sha IS NULL) FROM commits
  UNION ALL SELECT 'stg_commits', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM commits
  UNION ALL SELECT 'stg_commits', 'committed_at', 'not_null', count(*) FILTER (WHERE committed_at IS NULL) FROM commits
  UNION ALL SELECT 'stg_commits', 'commit_id', 'unique', (SELECT count(*) FROM (SELECT sha FROM commits WHERE sha IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_pull_requests', 'pr_id', 'not_null', count(*) FILTER (WHERE pr_id IS NULL) FROM latest
  UNION ALL SELECT 'stg_pull_requests', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM latest
  UNION ALL SELECT 'stg_pull_requests', 'pr_state', 'not_null', count(*) FILTER (WHERE state IS NULL) FROM latest
  UNION ALL SELECT 'stg_pull_requests', 'pr_id', 'unique', (SELECT count(*) FROM (SELECT pr_id FROM latest WHERE pr_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_pull_requests', 'pr_state', 'accepted_values', count(DISTINCT state) FILTER (WHERE state NOT IN ('open', 'closed')) FROM latest
  UNION ALL SELECT 'stg_issues', 'issue_id', 'not_null', count(*) FILTER (WHERE issue_id IS NULL) FROM issues
  UNION ALL SELECT 'stg_issues', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM issues
  UNION ALL SELECT 'stg_issues', 'issue_state', 'not_null', count(*) FILTER (WHERE state IS NULL) FROM issues
  UNION ALL SELECT 'stg_issues', 'issue_id', 'unique', (SELECT count(*) FROM (SELECT issue_id FROM issues WHERE issue_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_issues', 'issue_state', 'accepted_values', count(DISTINCT state) FILTER (WHERE state NOT IN ('open', 'closed')) FROM issues
  UNION ALL SELECT 'stg_contributors', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM contributors
  UNION ALL SELECT 'stg_contributors', 'contribution_count', 'not_null', count(*) FILTER (WHERE contributions IS NULL) FROM contributors
  UNION ALL SELECT 'dim_repos', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM repos
  UNION ALL SELECT 'dim_repos', 'repo_full_name', 'not_null', count(*) FILTER (WHERE full_name IS NULL) FROM repos
  UNION ALL SELECT 'dim_repos', 'primary_language', 'not_null', count(*) FILTER (WHERE language IS NULL) FROM repos
  UNION ALL SELECT 'dim_repos', 'repo_id', 'unique', (SELECT count(*) FROM (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_repos', 'repo_full_name', 'unique', (SELECT count(*) FROM (SELECT full_name FROM repos WHERE full_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_users', 'user_login', 'not_null', count(*) FILTER (WHERE user_login IS NULL) FROM users
  UNION ALL SELECT 'dim_users', 'total_commits', 'not_null', count(*) FILTER (WHERE total_commits IS NULL) FROM users
  UNION ALL SELECT 'dim_users', 'user_login', 'unique', (SELECT count(*) FROM (SELECT user_login FROM users GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_commits', 'commit_id', 'not_null', count(*) FILTER (WHERE sha IS NULL) FROM commits
  UNION ALL SELECT 'fct_commits', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM commits
  UNION ALL SELECT 'fct_commits', 'committed_at', 'not_null', count(*) FILTER (WHERE committed_at IS NULL) FROM commits
  UNION ALL SELECT 'fct_commits', 'commit_id', 'unique', (SELECT count(*) FROM (SELECT sha FROM commits WHERE sha IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_commits', 'repo_id', 'relationships', count(*) FILTER (WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL)) FROM commits
  UNION ALL SELECT 'fct_pull_requests', 'pr_id', 'not_null', count(*) FILTER (WHERE pr_id IS NULL) FROM fpr
  UNION ALL SELECT 'fct_pull_requests', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM fpr
  UNION ALL SELECT 'fct_pull_requests', 'pr_id', 'unique', (SELECT count(*) FROM (SELECT pr_id FROM fpr WHERE pr_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_pull_requests', 'pr_size', 'accepted_values', count(DISTINCT pr_size) FILTER (WHERE pr_size NOT IN ('small', 'medium', 'large')) FROM fpr
  UNION ALL SELECT 'fct_pull_requests', 'repo_id', 'relationships', count(*) FILTER (WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL)) FROM fpr
  UNION ALL SELECT 'fct_pull_requests', '', 'merged_after_created', count(*) FILTER (WHERE merged_at < created_at) FROM fpr
  UNION ALL SELECT 'fct_issues', 'issue_id', 'not_null', count(*) FILTER (WHERE issue_id IS NULL) FROM fis
  UNION ALL SELECT 'fct_issues', 'repo_id', 'not_null', count(*) FILTER (WHERE repo_id IS NULL) FROM fis
  UNION ALL SELECT 'fct_issues', 'issue_id', 'unique', (SELECT count(*) FROM (SELECT issue_id FROM fis WHERE issue_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_issues', 'discussion_level', 'accepted_values', count(DISTINCT discussion_level) FILTER (WHERE discussion_level NOT IN ('no discussion', 'light discussion', 'heavy discussion')) FROM fis
  UNION ALL SELECT 'fct_issues', 'repo_id', 'relationships', count(*) FILTER (WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM repos WHERE repo_id IS NOT NULL)) FROM fis
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM rules
