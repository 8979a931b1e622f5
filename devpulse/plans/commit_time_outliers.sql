-- Commits with no date, dated before 2024-01-01, or dated after their ingestion.
SELECT sha, repo_id, committed_at, ingested_at,
       CASE WHEN committed_at IS NULL THEN 'missing'
            WHEN committed_at < TIMESTAMP '2024-01-01 00:00:00' THEN 'before_window'
            ELSE 'after_ingest' END AS issue
FROM commits
WHERE committed_at IS NULL OR committed_at < TIMESTAMP '2024-01-01 00:00:00' OR committed_at > ingested_at
