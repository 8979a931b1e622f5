-- Each commit with its repo's language and its week and month.
SELECT c.sha AS commit_id, c.repo_id, c.repo_full_name, c.author_login, c.author_name,
       c.message AS commit_message, c.committed_at,
       CAST(date_trunc('week', c.committed_at) AS TIMESTAMP) AS commit_week,
       CAST(date_trunc('month', c.committed_at) AS TIMESTAMP) AS commit_month,
       r.language AS primary_language, c.ingested_at
FROM commits c LEFT JOIN repos r ON c.repo_id = r.repo_id
