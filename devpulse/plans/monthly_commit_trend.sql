-- Commits per repo and month with the previous calendar month's commits (0 when none).
WITH m AS (
  SELECT repo_id, CAST(date_trunc('month', committed_at) AS TIMESTAMP) AS month, count(*) AS commits
  FROM commits WHERE committed_at IS NOT NULL GROUP BY 1, 2
)
SELECT c.repo_id, c.month, c.commits, coalesce(p.commits, 0) AS previous_commits,
       c.commits - coalesce(p.commits, 0) AS change
FROM m c LEFT JOIN m p ON p.repo_id = c.repo_id AND p.month = c.month - INTERVAL 1 MONTH
