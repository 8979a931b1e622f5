-- Issues with language, close flag, hours to close, discussion level, week and month.
SELECT i.issue_id, i.issue_number, i.repo_id, i.repo_full_name, i.title AS issue_title,
       i.state AS issue_state, i.author_login, i.created_at AS issue_created_at,
       i.closed_at AS issue_closed_at, i.comments AS comment_count, i.labels,
       r.language AS primary_language,
       i.closed_at IS NOT NULL AS is_closed,
       CASE WHEN i.closed_at IS NOT NULL THEN date_diff('hour', i.created_at, i.closed_at) END
         AS hours_to_close,
       CASE WHEN i.comments = 0 THEN 'no discussion'
            WHEN i.comments < 5 THEN 'light discussion'
            ELSE 'heavy discussion' END AS discussion_level,
       CAST(date_trunc('week', i.created_at) AS TIMESTAMP) AS issue_week,
       CAST(date_trunc('month', i.created_at) AS TIMESTAMP) AS issue_month
FROM issues i LEFT JOIN repos r ON i.repo_id = r.repo_id
