-- One row per commit author login with the identity of its latest commit.
WITH latest AS (
  SELECT author_login, author_name, author_email FROM commits
  WHERE author_login IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author_login
                             ORDER BY committed_at DESC NULLS LAST, sha DESC) = 1
), stats AS (
  SELECT author_login, count(*) AS total_commits, count(DISTINCT repo_id) AS repos_contributed_to,
         min(committed_at) AS first_commit_at, max(committed_at) AS latest_commit_at
  FROM commits WHERE author_login IS NOT NULL GROUP BY author_login
)
SELECT s.author_login AS user_login, l.author_name AS user_name, l.author_email AS user_email,
       s.total_commits, s.repos_contributed_to, s.first_commit_at, s.latest_commit_at
FROM stats s JOIN latest l USING (author_login)
