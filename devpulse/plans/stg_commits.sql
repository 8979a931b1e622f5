-- Commits with staging names; repeated commits kept.
SELECT sha AS commit_id, repo_id, repo_full_name, author_login, author_name, author_email,
       message AS commit_message, committed_at, ingested_at
FROM commits
