-- Logins with at least 1% of all commit rows, with their exact counts.
SELECT author_login, count(*) AS est_commits FROM commits WHERE author_login IS NOT NULL
GROUP BY author_login HAVING count(*) >= 0.01 * (SELECT count(*) FROM commits)
