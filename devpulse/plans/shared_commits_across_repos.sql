-- Shas found in two or more repositories.
SELECT sha, count(DISTINCT repo_id) AS repos, min(repo_id) AS first_repo_id, count(*) AS rows
FROM commits GROUP BY sha HAVING count(DISTINCT repo_id) >= 2
