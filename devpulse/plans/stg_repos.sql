-- Repos with staging names, one row per raw row.
SELECT repo_id, full_name AS repo_full_name, owner_login, name AS repo_name, description,
       language AS primary_language, stargazers_count AS stars, forks_count AS forks,
       watchers_count AS watchers, open_issues_count AS open_issues, topics,
       created_at AS repo_created_at, updated_at AS repo_updated_at, ingested_at
FROM repos
