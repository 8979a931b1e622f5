-- Per repo: dated commits, Saturday/Sunday commits and their share.
SELECT repo_id, count(*) AS commits,
       count(*) FILTER (WHERE dayofweek(CAST(committed_at AS DATE)) IN (0, 6)) AS weekend_commits,
       CAST(count(*) FILTER (WHERE dayofweek(CAST(committed_at AS DATE)) IN (0, 6)) AS DOUBLE) / count(*) AS weekend_share
FROM commits WHERE committed_at IS NOT NULL GROUP BY repo_id
