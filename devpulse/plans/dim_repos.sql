-- Repo attributes plus distinct human ('User') contributor logins, 0 when none.
WITH humans AS (
  SELECT repo_id, count(DISTINCT contributor_login) AS total_contributors
  FROM contributors
  WHERE contributor_type = 'User' AND contributor_login IS NOT NULL
  GROUP BY repo_id
)
SELECT r.repo_id, r.full_name AS repo_full_name, r.owner_login, r.name AS repo_name, r.description,
       r.language AS primary_language, r.stargazers_count AS stars, r.forks_count AS forks,
       r.watchers_count AS watchers, r.open_issues_count AS open_issues, r.topics,
       CAST(coalesce(h.total_contributors, 0) AS BIGINT) AS total_contributors,
       r.created_at AS repo_created_at, r.updated_at AS repo_updated_at
FROM repos r LEFT JOIN humans h ON r.repo_id = h.repo_id
