-- Contributors with contribution_count; every row kept.
SELECT repo_id, repo_full_name, contributor_login, contributor_name,
       contributions AS contribution_count, contributor_type, ingested_at
FROM contributors
