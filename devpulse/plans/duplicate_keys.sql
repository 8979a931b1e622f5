-- Key values occurring in more than one row of a raw table.
SELECT 'repos' AS table_name, 'repo_id' AS column_name, CAST(repo_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM repos WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1
UNION ALL SELECT 'repos', 'full_name', full_name, count(*) FROM repos WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(*) > 1
UNION ALL SELECT 'commits', 'sha', sha, count(*) FROM commits WHERE sha IS NOT NULL GROUP BY sha HAVING count(*) > 1
UNION ALL SELECT 'pull_requests', 'pr_id', CAST(pr_id AS VARCHAR), count(*) FROM pull_requests WHERE pr_id IS NOT NULL GROUP BY pr_id HAVING count(*) > 1
UNION ALL SELECT 'issues', 'issue_id', CAST(issue_id AS VARCHAR), count(*) FROM issues WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(*) > 1
