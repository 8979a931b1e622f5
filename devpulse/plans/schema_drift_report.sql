-- Every difference between the landed datasets' columns and types and the declared raw schemas.
WITH declared(table_name, column_name, declared_type) AS (
  VALUES
    ('repos', 'repo_id', 'bigint'),
    ('repos', 'full_name', 'string'),
    ('repos', 'owner_login', 'string'),
    ('repos', 'name', 'string'),
    ('repos', 'description', 'string'),
    ('repos', 'language', 'string'),
    ('repos', 'stargazers_count', 'bigint'),
    ('repos', 'forks_count', 'bigint'),
    ('repos', 'watchers_count', 'bigint'),
    ('repos', 'open_issues_count', 'bigint'),
    ('repos', 'created_at', 'timestamp_ntz'),
    ('repos', 'updated_at', 'timestamp_ntz'),
    ('repos', 'topics', 'string'),
    ('repos', 'ingested_at', 'timestamp_ntz'),
    ('commits', 'sha', 'string'),
    ('commits', 'repo_id', 'bigint'),
    ('commits', 'repo_full_name', 'string'),
    ('commits', 'author_login', 'string'),
    ('commits', 'author_name', 'string'),
    ('commits', 'author_email', 'string'),
    ('commits', 'message', 'string'),
    ('commits', 'committed_at', 'timestamp_ntz'),
    ('commits', 'ingested_at', 'timestamp_ntz'),
    ('pull_requests', 'pr_id', 'bigint'),
    ('pull_requests', 'pr_number', 'bigint'),
    ('pull_requests', 'repo_id', 'bigint'),
    ('pull_requests', 'repo_full_name', 'string'),
    ('pull_requests', 'title', 'string'),
    ('pull_requests', 'state', 'string'),
    ('pull_requests', 'author_login', 'string'),
    ('pull_requests', 'created_at', 'timestamp_ntz'),
    ('pull_requests', 'updated_at', 'timestamp_ntz'),
    ('pull_requests', 'closed_at', 'timestamp_ntz'),
    ('pull_requests', 'merged_at', 'timestamp_ntz'),
    ('pull_requests', 'comments', 'int'),
    ('pull_requests', 'review_comments', 'int'),
    ('pull_requests', 'commits', 'int'),
    ('pull_requests', 'additions', 'int'),
    ('pull_requests', 'deletions', 'int'),
    ('pull_requests', 'changed_files', 'int'),
    ('pull_requests', 'ingested_at', 'timestamp_ntz'),
    ('issues', 'issue_id', 'bigint'),
    ('issues', 'issue_number', 'bigint'),
    ('issues', 'repo_id', 'bigint'),
    ('issues', 'repo_full_name', 'string'),
    ('issues', 'title', 'string'),
    ('issues', 'state', 'string'),
    ('issues', 'author_login', 'string'),
    ('issues', 'created_at', 'timestamp_ntz'),
    ('issues', 'updated_at', 'timestamp_ntz'),
    ('issues', 'closed_at', 'timestamp_ntz'),
    ('issues', 'comments', 'int'),
    ('issues', 'labels', 'string'),
    ('issues', 'ingested_at', 'timestamp_ntz'),
    ('contributors', 'repo_id', 'bigint'),
    ('contributors', 'repo_full_name', 'string'),
    ('contributors', 'contributor_login', 'string'),
    ('contributors', 'contributor_name', 'string'),
    ('contributors', 'contributions', 'int'),
    ('contributors', 'contributor_type', 'string'),
    ('contributors', 'ingested_at', 'timestamp_ntz')
), actual AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN ('repos', 'commits', 'pull_requests', 'issues', 'contributors')
)
SELECT coalesce(d.table_name, a.table_name) AS table_name, coalesce(d.column_name, a.column_name) AS column_name,
       CASE WHEN a.column_name IS NULL THEN 'missing' WHEN d.column_name IS NULL THEN 'extra' ELSE 'type' END AS problem,
       d.declared_type, a.actual_type
FROM declared d FULL OUTER JOIN actual a ON d.table_name = a.table_name AND d.column_name = a.column_name
WHERE a.column_name IS NULL OR d.column_name IS NULL OR d.declared_type <> a.actual_type
