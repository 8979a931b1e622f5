-- Each distinct tracked name with the smallest non-zero repo_id of the exact same full_name.
WITH t AS (SELECT DISTINCT full_name FROM tracked_repos),
l AS (SELECT full_name, min(repo_id) AS repo_id FROM repos
      WHERE full_name IS NOT NULL AND repo_id <> 0 GROUP BY full_name)
SELECT t.full_name, l.repo_id,
       CASE WHEN l.repo_id IS NOT NULL THEN 'resolved' ELSE 'skipped' END AS status
FROM t LEFT JOIN l ON t.full_name = l.full_name
