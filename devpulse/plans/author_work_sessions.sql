WITH ordered AS (
  SELECT author_login, committed_at, sha, repo_id, committed_at - lag(committed_at) OVER w AS pause
  FROM commits WHERE author_login IS NOT NULL AND committed_at IS NOT NULL
  WINDOW w AS (PARTITION BY author_login ORDER BY committed_at)
), numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 2 HOURS) OVER (PARTITION BY author_login ORDER BY committed_at) AS session FROM ordered
)
SELECT author_login, min(committed_at) AS started_at, max(committed_at) AS ended_at,
  count(DISTINCT sha) AS commits, count(DISTINCT repo_id) AS repos
FROM numbered GROUP BY author_login, session
