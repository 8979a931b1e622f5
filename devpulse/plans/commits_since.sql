-- Commits authored at or after 2024-01-01 00:00 UTC.
SELECT * FROM commits WHERE committed_at >= TIMESTAMP '2024-01-01 00:00:00'
