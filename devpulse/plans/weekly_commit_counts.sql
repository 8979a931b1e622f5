-- Commits, distinct shas and distinct authors per repo and Monday-based week.
SELECT repo_id, CAST(date_trunc('week', committed_at) AS TIMESTAMP) AS week, count(*) AS commits,
       count(DISTINCT sha) AS distinct_commits, count(DISTINCT author_login) AS authors
FROM commits WHERE committed_at IS NOT NULL GROUP BY 1, 2
