-- Listed human contributors whose latest dated commit in the repo is 180 or more days before 2026-01-01.
WITH humans AS (
  SELECT DISTINCT repo_id, contributor_login FROM contributors
  WHERE contributor_type = 'User' AND contributor_login IS NOT NULL
), last AS (
  SELECT repo_id, author_login, max(committed_at) AS last_commit_at, count(*) AS commits
  FROM commits WHERE author_login IS NOT NULL AND committed_at IS NOT NULL GROUP BY 1, 2
)
SELECT h.repo_id, h.contributor_login, l.last_commit_at, l.commits,
       date_diff('day', CAST(l.last_commit_at AS DATE), DATE '2026-01-01') AS days_since_last_commit
FROM humans h JOIN last l ON h.repo_id = l.repo_id AND h.contributor_login = l.author_login
WHERE l.last_commit_at <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
