-- Commits, distinct authors and distinct repos per calendar day.
SELECT CAST(committed_at AS DATE) AS day, count(*) AS commits, count(DISTINCT author_login) AS authors,
       count(DISTINCT repo_id) AS repos
FROM commits WHERE committed_at IS NOT NULL GROUP BY 1
