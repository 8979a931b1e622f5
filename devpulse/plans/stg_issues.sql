-- Issues with staging names; repeated issues kept.
SELECT issue_id, issue_number, repo_id, repo_full_name, title AS issue_title, state AS issue_state,
       author_login, created_at AS issue_created_at, updated_at AS issue_updated_at,
       closed_at AS issue_closed_at, comments AS comment_count, labels, ingested_at
FROM issues
