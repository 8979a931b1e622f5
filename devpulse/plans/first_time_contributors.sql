-- New authors (first commit in the repo that month) and active authors per repo and month.
WITH d AS (
  SELECT repo_id, author_login, CAST(date_trunc('month', committed_at) AS TIMESTAMP) AS month
  FROM commits WHERE author_login IS NOT NULL AND committed_at IS NOT NULL
), f AS (SELECT repo_id, author_login, min(month) AS first_month FROM d GROUP BY 1, 2),
am AS (SELECT DISTINCT repo_id, author_login, month FROM d)
SELECT am.repo_id, am.month, count(*) FILTER (WHERE am.month = f.first_month) AS new_authors,
       count(*) AS active_authors
FROM am JOIN f ON am.repo_id = f.repo_id AND am.author_login = f.author_login
GROUP BY am.repo_id, am.month
HAVING count(*) FILTER (WHERE am.month = f.first_month) > 0
