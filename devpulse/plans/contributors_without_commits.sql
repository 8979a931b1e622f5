-- Listed human contributors with no commit of the same login in the same repo.
SELECT repo_id, contributor_login, max(contributions) AS contributions
FROM contributors c
WHERE contributor_type = 'User' AND contributor_login IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM commits m WHERE m.repo_id = c.repo_id AND m.author_login = c.contributor_login)
GROUP BY repo_id, contributor_login
