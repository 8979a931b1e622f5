-- Normalised emails with unlinked commits, and the logins the same email has elsewhere.
SELECT e AS email, count(*) FILTER (WHERE author_login IS NULL) AS unlinked_commits,
       count(DISTINCT repo_id) FILTER (WHERE author_login IS NULL) AS repos,
       coalesce(string_agg(DISTINCT author_login, ',' ORDER BY author_login), '') AS known_logins
FROM (SELECT lower(trim(author_email)) AS e, author_login, repo_id FROM commits WHERE author_email IS NOT NULL)
GROUP BY e HAVING count(*) FILTER (WHERE author_login IS NULL) > 0
